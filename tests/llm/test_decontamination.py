"""Tests for benchmark decontamination against a brute-force n-gram search."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from moodatlas.llm import queries
from moodatlas.llm.decontamination import find_contamination, remove_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    write_data_dir,
    create_corpus_df,
    prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_rows


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def reference_overlap(
    documents: list[tuple], benchmark: list[tuple], window: int
) -> list[tuple]:
    """Return each document's benchmark overlap as sorted ``(doc_id, n_words, n_hit, items)`` tuples."""
    items_by_ngram, result = defaultdict(set), []
    for item_id, text in benchmark:
        words = tokenize(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            items_by_ngram[words[start : start + window]].add(item_id)
    lengths = {len(words) for words in items_by_ngram}
    for doc_id, text, *_ in documents:
        words, hit_positions, items = tokenize(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_items := items_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    items |= matched_items
        result.append(
            (doc_id, len(words), len(hit_positions), sorted(map(str, items - {None})))
        )
    return sorted(result, key=str)


def assert_report_matches_reference(spark, input_dir: str) -> None:
    expected = [
        (
            *counts,
            len(items),
            sha256(",".join(items).encode()).hexdigest(),
            counts[2] > 0,
        )
        for *counts, items in reference_overlap(
            read_table_rows(input_dir, "documents"),
            read_table_rows(input_dir, "benchmark"),
            10,
        )
    ]
    assert sorted(
        collect_rows(queries.benchmark_overlap(spark, input_dir)), key=str
    ) == sorted(expected, key=str)


def test_stored_documents_match_reference(spark, data_dir):
    assert_report_matches_reference(spark, data_dir)


def test_handles_edge_case_long_and_duplicate_texts_and_items(spark, tmp_path):
    long_item = prose(1, 2500)
    boundary_excerpt = " ".join(long_item.split()[995:1012])
    benchmark = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_item),
        (9, boundary_excerpt),
        (9, boundary_excerpt),
        (None, "no id"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(2, 50_000)} {long_item.upper()}",
        boundary_excerpt,
        "NO, id!",
        "someone",
        prose(1, 9),
    ]
    assert_report_matches_reference(
        spark,
        write_data_dir(
            tmp_path,
            documents=[(None, text) for text in texts] * 2,
            benchmark=benchmark,
        ),
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 120])
def test_matches_are_independent_of_benchmark_sharding(
    spark, any_size, automaton_bytes
):
    rng = random.Random(0)
    benchmark = [
        (n % 25, " ".join(rng.choices("abcd", k=rng.randint(3, 9)))) for n in range(30)
    ]
    documents = [(n, "-".join(rng.choices("abcdeA", k=n))) for n in range(60)] * 2 + [
        (60, None)
    ]
    input_dfs = create_corpus_df(spark, "documents", documents), create_corpus_df(
        spark, "benchmark", benchmark
    )
    actual = find_contamination(*input_dfs, window=4, automaton_bytes=automaton_bytes)
    actual = collect_rows(actual.select("doc_id", "n_words", "n_hit", "items"))
    assert sorted(actual, key=str) == reference_overlap(documents, benchmark, 4)


def test_spans_index_original_text_and_can_be_removed(spark):
    # The question and answer are synthetic test data.
    items = [("q1", "Which river is the longest?", "The Große Ölbach")]
    benchmark = spark.createDataFrame(
        items, "id string, question string, answer string"
    )
    contaminated_text = (
        "😀 Quiz: WHICH  river -- is the\nlongest?! Well… (the große Ölbach), they say."
    )
    docs = create_corpus_df(
        spark,
        "documents",
        [(1, contaminated_text), (2, "is the longest the große"), (3, None)],
    )
    options = {"fields": ["question", "answer"], "item": "id", "window": 4}
    spans = (
        find_contamination(docs, benchmark, **options)
        .where("n_hit > 0")
        .collect()[0]
        .spans
    )
    assert [contaminated_text[span.start : span.end] for span in spans] == [
        "WHICH  river -- is the\nlongest",
        "the große Ölbach",
    ]

    clean_texts = {2: "is the longest the große", 3: None}
    assert (
        dict(
            collect_rows(
                remove_contamination(docs, benchmark, **options).select(
                    "doc_id", "text"
                )
            )
        )
        == clean_texts
    )
    trimmed = remove_contamination(docs, benchmark, max_share=0.9, **options)
    assert trimmed.columns == docs.columns
    assert dict(collect_rows(trimmed.select("doc_id", "text"))) == {
        1: "😀 Quiz: ?! Well… (), they say.",
        **clean_texts,
    }


def test_texts_are_scanned_once_and_not_shuffled(spark, data_dir):
    input_dfs = (
        queries.read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    plan = get_physical_plan(remove_contamination(*input_dfs))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_preserves_extra_columns_and_handles_empty_tables(spark, tmp_path):
    docs = with_clashing_columns(create_corpus_df(spark, "documents", [(1, "one two")]))
    docs = docs.selectExpr("*", "1 AS spans", "2 AS found")
    benchmark = with_clashing_columns(
        create_corpus_df(spark, "benchmark", [(1, "two")])
    )
    assert_clashing_columns_preserved(find_contamination(docs, benchmark))
    assert_clashing_columns_preserved(
        remove_contamination(docs, benchmark, max_share=1)
    )
    assert_report_matches_reference(
        spark, write_data_dir(tmp_path, documents=[(1, "one two")])
    )
    assert_report_matches_reference(
        spark, write_data_dir(tmp_path, benchmark=[(1, "one two")])
    )
