"""Test data and helpers for the corpus operator tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "İstanbul ÉTÉ 😀 a\x00b   ß",
    "x" * 70_000,
]
# Column names that the operators use internally, plus two that require quoting.
CLASHING_COLUMNS = "row result size id label blob print position part run draw coin first n _salt a.b c`d".split()


def create_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Create an Arrow table with the named corpus schema. Missing trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name], row)) for row in rows],
        pa.schema(SCHEMAS[table_name]),
    )


def create_corpus_df(spark, table_name: str, rows: list[tuple]):
    """Create a multi-partition DataFrame with the named corpus schema."""
    return spark.createDataFrame(create_arrow_table(table_name, rows)).repartition(3)


def write_data_dir(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet and return the directory path. Unspecified tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a table from a data directory as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def with_clashing_columns(df):
    """Add each missing column in ``CLASHING_COLUMNS``, with its own name as the value."""
    extra_cols = [
        f"'{name}' AS `{name.replace('`', '``')}`"
        for name in CLASHING_COLUMNS
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_cols)


def assert_clashing_columns_preserved(df) -> None:
    """Assert that each column in ``CLASHING_COLUMNS`` appears exactly once with its values unchanged."""
    rows = df.collect()
    assert rows and len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def prose(seed: int, n_words: int) -> str:
    """Generate deterministic synthetic text of ``n_words`` words."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu re sa ti vo we zy ba de".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
