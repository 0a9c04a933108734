"""Tests that corpus reports with a reference SQL query return the same rows as that query."""

import duckdb
import pyarrow as pa
import pytest

from moodatlas.llm import queries, queries_sql
from moodatlas.sources.tables import table_path
from tests.llm.support import SCHEMAS
from tests.support import assert_rows_equal


@pytest.mark.parametrize("report", ["strongest_collocations", "benchmark_overlap"])
def test_report_matches_reference_sql(spark, data_dir, report):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        expected = pa.table(connection.sql(getattr(queries_sql, report.upper())))
    assert_rows_equal(getattr(queries, report)(spark, data_dir), expected)
