"""Tests for phrase counts and collocations against a pure-Python reference implementation."""

import random
import re
from collections import Counter

import pytest

from moodatlas.llm import queries
from moodatlas.llm.collocations import (
    mine_collocations,
    score_phrases,
    top_collocations,
    with_part_counts,
)
from moodatlas.llm.phrase_counts import count_phrases
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    create_corpus_df,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_rows, settings


def reference_ngram_counts(documents: list[tuple], max_n: int) -> Counter:
    counts = Counter()
    for _, text, lang, *_ in documents:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_n, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def reference_collocations(
    documents: list[tuple], max_n: int, min_count: int, top_k: int
) -> list[tuple]:
    counts = reference_ngram_counts(documents, max_n)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if end - start < len(words)
        and 100 * count >= 50 * counts[lang, words[start:end]]
    }
    scored, ranks, result = [], Counter(), []
    for lang, words in candidates.keys() - subsumed:
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        scores = [
            10**6 * counts[lang, words] ** 2 // (left * right) for left, right in splits
        ]
        weakest_split = splits[scores.index(min(scores))]
        scored.append(
            (
                lang,
                " ".join(words),
                counts[lang, words],
                *weakest_split,
                counts[lang, ()],
                min(scores),
            )
        )
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        result += [(lang, ranks[lang], *rest)] * (ranks[lang] <= top_k)
    return sorted(result)


def generate_documents(seed: int) -> list[tuple]:
    """Generate documents from a small vocabulary with shared prefixes and characters that sort before a space."""
    rng = random.Random(seed)
    words = [
        "a",
        "a",
        "a",
        "A",
        "a\x01",
        "ab",
        "É",
        "é",
        "😀",
        "\uffff",
        "\x00",
        "new york city",
        "san jose",
        "b\xa0c",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\r\n", "\x0b", "?!"]
    texts = (
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(80))
        for _ in range(60)
    )
    return [
        (n, text, rng.choice(["en", "en", "", "und", None]))
        for n, text in enumerate(texts)
    ]


def test_stored_documents_match_reference(spark, data_dir):
    actual = collect_rows(queries.strongest_collocations(spark, data_dir))
    assert sorted(actual) == reference_collocations(
        read_table_rows(data_dir, "documents"), 3, 10, 2000
    )


def test_counts_are_independent_of_pooling_and_bucketing(spark):
    rows = generate_documents(0) + [(None, text, None) for text in EDGE_CASE_TEXTS] * 2
    expected = [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in reference_ngram_counts(rows, 3).items()
    ]
    assert sorted(
        collect_rows(
            count_phrases(
                create_corpus_df(spark, "documents", rows), 3, pool_bytes=5000
            )
        )
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("longest", "least", "top"), [(2, 1, 1000), (3, 3, 25), (5, 2, 10_000)]
)
def test_collocations_match_reference_across_partitions_and_batches(
    spark, as_if_huge, longest, least, top
):
    rows = generate_documents(longest)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        docs = with_clashing_columns(create_corpus_df(spark, "documents", rows))
        actual = top_collocations(
            mine_collocations(docs, longest=longest, min_count=least), top
        )
        actual = collect_rows(
            actual.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        )
    assert sorted(actual) == reference_collocations(rows, longest, least, top)


def test_counts_overlapping_ngrams_and_drops_subsumed_phrases(spark, tmp_path):
    rows = [
        (1, "Ha " * 100_000, None),
        (2, "p q", "de"),
        *[(3, "x y z. x y", "en"), (4, "p q r. p q", "de")] * 10,
    ]
    assert sorted(
        collect_rows(
            queries.strongest_collocations(
                spark, write_data_dir(tmp_path, documents=rows)
            )
        )
    ) == [
        ("de", 1, "p q", 21, 21, 21, 52, 1_000_000),
        ("de", 2, "p q r", 10, 21, 10, 52, 476_190),
        ("en", 1, "x y z", 10, 20, 10, 50, 500_000),
        ("und", 1, "ha ha ha", 99_998, 100_000, 99_999, 100_000, 999_970),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**15 + 3
    rows = [
        ("en", phrase, 2, count, [1, count + delta], [1, count], 0)
        for phrase, delta in [("a b", 0), ("c d", 1)]
    ]
    part_fields = "lefts array<long>, rights array<long>, extension long"
    schema = f"lang string, phrase string, n_words int, count long, {part_fields}"
    scored = score_phrases(spark.createDataFrame(rows, schema), 50)
    assert dict(collect_rows(scored.select("phrase", "score"))) == {
        "a b": 1_000_000,
        "c d": 999_999,
    }


def test_part_counts_plan_has_no_hash_join_or_hash_aggregate(spark):
    counts = count_phrases(
        create_corpus_df(spark, "documents", generate_documents(1)), 3, 2
    )
    plan = get_physical_plan(with_part_counts(counts, 3))
    assert "HashJoin" not in plan and "HashAggregate" not in plan


@pytest.mark.parametrize("texts", [[], [None, "", " . "], ["too rare"]])
def test_returns_no_rows_without_candidates(spark, tmp_path, texts):
    input_dir = write_data_dir(tmp_path, documents=list(enumerate(texts)))
    assert queries.strongest_collocations(spark, input_dir).count() == 0
