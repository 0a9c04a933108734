"""Tests for the Merkle manifest against a pure-Python reference implementation."""

import pytest
from pyspark.sql.functions import col, expr

from moodatlas.llm.merkle import (
    MerkleManifest,
    audit_dataset,
    leaf_digest,
    verify_proofs,
)
from tests.llm import plain_merkle
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_corpus_df,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_rows

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def documents(source_sizes: dict) -> list[tuple]:
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return [
        (7919 * n % 1009 - 500, f"Text {n}", "en", source, n)
        for n, source in enumerate(sources)
    ]


def assert_matches_reference_manifest(spark, rows: list[tuple], fanout: int) -> None:
    manifest = MerkleManifest.build(
        create_corpus_df(spark, "documents", rows), FIELDS, fanout=fanout
    )
    expected = plain_merkle.build_manifest(rows, fanout)
    actual = [
        (*row[:4], [tuple(step) for step in row.proof])
        for row in manifest.proofs().collect()
    ]
    assert sorted(actual, key=str) == sorted(
        ((row[0], *rest) for row, *rest in expected), key=str
    )
    assert manifest.root() == expected[0][3]
    assert dict(collect_rows(manifest.subroots())) == {
        row[3]: subroot for row, _, subroot, *_ in expected
    }


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_manifest_matches_reference_across_tree_shapes(spark, fanout):
    source_sizes = {
        None: 1,
        "": fanout,
        "a": fanout + 1,
        "Z": fanout**2,
        "é": fanout**2 + 1,
        "\uffff": 2,
        "😀": 1,
    }
    assert_matches_reference_manifest(spark, documents(source_sizes), fanout)


def test_handles_edge_case_texts_nulls_and_duplicates_across_partitions(
    spark, as_if_huge
):
    edge_case_rows = [
        (n % 3 or None, text, None, "-", None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_matches_reference_manifest(
        spark, edge_case_rows * 2 + [(None,) * 5] * 40 + documents({"hot": 90}), 16
    )


def test_single_leaf_is_root(spark):
    assert_matches_reference_manifest(spark, documents({"only": 1}), 16)


def test_only_unchanged_rows_pass_proof_verification(spark, tmp_path):
    docs = create_corpus_df(spark, "documents", documents({"a": 20, "b": 3}))
    manifest = MerkleManifest.build(docs, FIELDS)
    assert not any(
        join in get_physical_plan(manifest.proofs())
        for join in ("Cartesian", "NestedLoop")
    )
    manifest.write(str(tmp_path))
    proofs = spark.read.parquet(f"{tmp_path}/proofs")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/root")) == [(manifest.root(),)]
    tampered_df = docs.withColumn(
        "text",
        expr("CASE n_chars WHEN 4 THEN NULL WHEN 21 THEN text || ' ' ELSE text END"),
    )
    received_df = tampered_df.union(
        create_corpus_df(spark, "documents", [(9999, "New", "en", "a", 99)])
    ).join(proofs, "doc_id", "left")
    actual = verify_proofs(received_df, leaf_digest([col(field) for field in FIELDS]))
    assert sorted(row.n_chars for row in actual.collect() if not row.verified) == [
        4,
        21,
        99,
    ]


def test_audit_reports_status_of_every_key(spark):
    rows = (
        [(n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
        + [(None, "twin")] * 3
        + [(9, "twin")] * 2
    )
    manifest = MerkleManifest.build(create_corpus_df(spark, "documents", rows), FIELDS)
    proofs = manifest.proofs().checkpoint()
    root = manifest.root()

    def run_audit(received_rows: list[tuple], published_proofs=proofs) -> dict:
        report = audit_dataset(
            with_clashing_columns(create_corpus_df(spark, "documents", received_rows)),
            FIELDS,
            published_proofs,
            root,
        )
        return {key: tuple(rest) for key, *rest in collect_rows(report)}

    # Simulate corruption: change a null text to empty, drop a unique row and a duplicate, repeat one row and add a new one.
    corrupted_rows = [(0, "", None, "a"), *rows[2:7], rows[2], *rows[8:], (8, "new")]
    assert run_audit(corrupted_rows) == {
        0: (0, 1, 1, "altered"),
        1: (0, 1, 0, "missing"),
        2: (1, 0, 1, "unlisted"),
        **dict.fromkeys(range(3, 7), (1, 0, 0, "intact")),
        8: (0, 0, 1, "unlisted"),
        9: (2, 0, 0, "intact"),
        None: (2, 1, 0, "missing"),
    }
    forged_proofs = MerkleManifest.build(
        create_corpus_df(spark, "documents", corrupted_rows), FIELDS
    ).proofs()
    assert {
        status for *_, status in run_audit(corrupted_rows, forged_proofs).values()
    } == {"unlisted"}
    assert {status for *_, status in run_audit([]).values()} == {"missing"}
    assert run_audit([], proofs.limit(0)) == {}


def test_preserves_extra_columns_and_handles_empty_tables(spark):
    docs = with_clashing_columns(
        create_corpus_df(spark, "documents", documents({"a": 3}))
    ).selectExpr("*", "1 AS root")
    proofs = MerkleManifest.build(
        docs, FIELDS, keep=[*CLASHING_COLUMNS, "root"]
    ).proofs()
    assert_clashing_columns_preserved(proofs)
    empty_manifest = MerkleManifest.build(
        create_corpus_df(spark, "documents", []), FIELDS
    )
    assert empty_manifest.root() is None and empty_manifest.proofs().count() == 0
