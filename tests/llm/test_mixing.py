"""Tests for source mixing against targets computed with exact rational arithmetic."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from moodatlas.llm import queries
from moodatlas.llm.mixing import (
    cyclic_weights,
    emit_copies,
    mix_sources,
    named_weights,
    plan_mix,
    word_count,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    write_data_dir,
    create_corpus_df,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_by_key, collect_rows


def exact_targets(sizes: dict, budget=Fraction(3, 2), max_repeats=2) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped_targets.values())
        allocations = {
            s: remaining_budget * w / sum(weights.values()) for s, w in weights.items()
        }
        if not (
            sources_over_cap := [
                s for s in allocations if allocations[s] > max_repeats * sizes[s]
            ]
        ):
            return capped_targets | allocations
        for source in sources_over_cap:
            capped_targets[source] = max_repeats * sizes[source]
            del weights[source]


def test_sizes_and_targets_are_exact(spark, data_dir, tmp_path, any_size):
    edge_case_rows = [
        (-1 - n, text, None, [None, "", "é", "😀", "￿"][n % 5])
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows = [
        *read_table_rows(data_dir, "documents"),
        *edge_case_rows,
        (None, None, None, "silent"),
    ]
    doc_sizes = {row[0]: len((row[1] or "").encode().split()) for row in rows}
    source_sizes = Counter()
    for row in rows:
        source_sizes[row[3]] += doc_sizes[row[0]]
    targets = exact_targets(source_sizes)
    actual = collect_by_key(
        queries.source_mix(spark, write_data_dir(tmp_path, documents=rows)), "doc_id"
    )
    assert len(actual) == len(rows)
    for doc_id, _, _, source, *_ in rows:
        row, rate = actual[doc_id], targets[source] / max(source_sizes[source], 1)
        assert (row.size, row.source_size) == (doc_sizes[doc_id], source_sizes[source])
        assert row.target == pytest.approx(float(targets[source]))
        assert row.taken in {int(rate) * row.size, -(-rate // 1) * row.size}


def test_report_counts_words_in_emitted_rows(spark, tmp_path, monkeypatch):
    def emit_altered_copies(plan_df):
        # Simulate a dropped row and an extra word; these affect the report only if it counts emitted rows.
        return (
            emit_copies(plan_df)
            .where("doc_id != 2")
            .withColumn("size", col("size") + 1)
        )

    monkeypatch.setattr(queries.mixing, "emit_copies", emit_altered_copies)
    rows = [
        (1, "a b", "en", "rare"),
        (2, "lost", "en", "rare"),
        (3, "w " * 100, "en", "web"),
    ]
    actual = collect_by_key(
        queries.source_mix(spark, write_data_dir(tmp_path, documents=rows)), "doc_id"
    )
    assert [(actual[n].size, actual[n].taken) for n in (1, 2)] == [(2, 6), (1, 0)]


def test_rows_with_duplicate_or_null_ids_count_only_their_own_copies(
    spark, tmp_path, any_size
):
    rare_rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "c"),
        (None, "d e f"),
        (None, "d e f"),
        (None, None),
    ]
    rows = [
        *((n, text, "en", "rare") for n, text in rare_rows),
        (2, "w " * 100, "en", "web"),
    ]
    report = queries.source_mix(spark, write_data_dir(tmp_path, documents=rows))
    actual = collect_rows(report.where("size < 100").select("doc_id", "size", "taken"))
    assert Counter(actual) == {
        (1, 2, 4): 2,
        (1, 1, 2): 1,
        (None, 3, 6): 2,
        (None, 0, 0): 1,
    }


def test_mix_approximates_targets_and_is_independent_of_partitioning(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id < 20000, 'web', 'books') AS source"
    )
    mixes = [
        sorted(
            collect_rows(
                mix_sources(
                    docs.repartition(n_partitions),
                    named_weights({"web": 1, "books": 3}),
                    lit(5),
                )
            )
        )
        for n_partitions in (1, 6)
    ]
    assert mixes[0] == mixes[1]
    assert Counter(source for _, source in mixes[0]) == pytest.approx(
        {"web": 7500, "books": 22_500}, rel=0.03
    )
    assert {n for (_, source), n in Counter(mixes[0]).items() if source == "books"} == {
        2,
        3,
    }


def test_excess_budget_is_unused_when_sources_reach_max_repeats(spark):
    docs = create_corpus_df(
        spark,
        "documents",
        [(1, "a b", "en", "x")] * 2 + [(2, "c", "en", "y"), (3, "d", "en", None)],
    )
    plan_df = plan_mix(
        docs,
        named_weights({"x": 1, "y": 5}),
        word_count("text"),
        budget=50,
        max_repeats=3,
    )
    assert sorted(collect_rows(plan_df.select("doc_id", "target", "copies"))) == [
        (1, 12, 3)
    ] * 2 + [(2, 3, 3), (3, 0, 0)]


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(
            create_corpus_df(spark, "documents", [(1, "a", "en", "x")]),
            named_weights({"x": -1}),
            lit(1),
        )


def test_preserves_extra_columns_and_handles_empty_tables(spark, tmp_path):
    docs = with_clashing_columns(
        create_corpus_df(spark, "documents", [(1, "a b", "en", "x")])
    ).withColumn("copies", lit(9))
    mixed = mix_sources(docs, cyclic_weights([1]), word_count("text"), budget=2)
    assert collect_rows(mixed) == collect_rows(docs) * 2
    assert_clashing_columns_preserved(
        plan_mix(docs, cyclic_weights([1]), word_count("text"))
    )
    assert queries.source_mix(spark, write_data_dir(tmp_path)).count() == 0
