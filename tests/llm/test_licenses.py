"""Tests for licence notice detection against a brute-force search. The misspelt notices are synthetic test data."""

import random
import re

import pytest

from moodatlas.llm import queries
from moodatlas.llm.licenses import BASE_NOTICES, Notice, find_notices
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    write_data_dir,
    create_corpus_df,
    prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_by_key, collect_rows


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def reference_report(doc_id: int, text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, notice.label)
        for notice, phrase in [
            (notice, notice.phrase.split()) for notice in BASE_NOTICES
        ]
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_notice_positions_match_reference(spark, data_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Under the",
        "MIT",
        "license",
        "licenses",
        "CC",
        "by-nc",
        "Apache_License,",
        "version\n2",
        "é",
        " ",
    ]
    texts = (
        [" ".join(rng.choices(fragments, k=200)) for _ in range(150)]
        + EDGE_CASE_TEXTS
        + ["cc by nc " * 5000]
    )
    rows = [row[:2] for row in read_table_rows(data_dir, "documents")] + list(
        enumerate(texts, 10**6)
    ) * 2
    actual = collect_rows(
        queries.license_notices(spark, write_data_dir(tmp_path, documents=rows))
    )
    assert sorted(row[:6] for row in actual) == sorted(
        reference_report(*row) for row in rows
    )
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert (
            score == 1 if base_labels else (0.9 <= score <= 1 if labels else score == 0)
        )


def test_finds_all_matches_within_threshold_with_exact_edit_distance(spark):
    phrase = "the quick brown fox jumps over it"
    rng = random.Random(1)
    texts = []
    for n in range(400):
        chars = list(phrase)
        for _ in range(n % 6):
            position = rng.choice(
                [0, len(chars), rng.randrange(len(chars)), rng.randrange(len(chars))]
            )
            chars[position : position + rng.randint(0, 1)] = rng.choice(
                ["", "é", "z", " "]
            )
        texts.append(f"{prose(n, n % 3)} {''.join(chars)} {prose(n, n % 2)}")
    actual = collect_by_key(
        find_notices(
            create_corpus_df(spark, "documents", list(enumerate(texts))),
            [Notice("fox", phrase)],
        ),
        "doc_id",
    )
    for n, words in enumerate(map(str.split, texts)):
        ngrams = (
            " ".join(words[a:b])
            for a in range(len(words))
            for b in range(a + 1, len(words) + 1)
        )
        min_distance = min(
            edit_distance(phrase, ngram)
            for ngram in ngrams
            if abs(len(ngram) - len(phrase)) < 7
        )
        assert [match.edits for match in actual[n].notices] == [min_distance][
            : min_distance <= 3
        ], texts[n]


def test_spans_index_original_text(spark):
    cases = {
        f"{prose(0, 40_000)} 😀 Released under\nthe  MIT Licence.": [
            ("mit", 1, "under\nthe  MIT Licence")
        ],
        "é (GNU Genral Pub1ic License)": [("gpl", 2, "GNU Genral Pub1ic License")],
        "under the MPL license; CC BY-ND": [
            ("mpl", 0, "under the MPL license"),
            ("cc-by-nd", 0, "CC BY-ND"),
        ],
        "Apache License, Version 1.1, or cc by nco": [],
    }
    for row in find_notices(
        create_corpus_df(spark, "documents", list(enumerate(cases)))
    ).collect():
        assert [
            (m.label, m.edits, row.text[m.start : m.end]) for m in row.notices
        ] == cases[row.text]


def test_similar_licence_name_is_not_treated_as_typo(spark, tmp_path):
    cases = {
        f"Released under the {name} license.": name.lower()
        for name in "LGPL AGPL EPL OFL BSL GPL BSD".split()
    }
    cases |= {
        "installed under the site license": "",
        "under the MTI license, or under the XPL license, or under the MIT0 license": "",
        "under the Godzilla Public License": "",
        "Creative Commons Attribution Commercial": "",
        "Creative Commons Attribution Non-Commercial": "cc-by-nc",
        "undr the MIT Licence": "mit",
        "the Mozila Public Licence": "mpl",
        "GNU Genral Pub1ic License": "gpl",
        "GNU Leser General Public License": "lgpl",
        "Apachee Licence, Version 2.0": "apache-2",
    }
    actual = queries.license_notices(
        spark, write_data_dir(tmp_path, documents=list(enumerate(cases)))
    )
    assert dict(zip(cases, (row.labels for row in sorted(actual.collect())))) == cases


def test_handles_extra_columns_and_empty_tables_and_rejects_empty_phrases(
    spark, tmp_path
):
    docs = with_clashing_columns(
        create_corpus_df(spark, "documents", [(None, "cc by nc")])
    )
    assert_clashing_columns_preserved(
        find_notices(docs.selectExpr("*", "1 AS notices"))
    )
    assert queries.license_notices(spark, write_data_dir(tmp_path)).count() == 0
    with pytest.raises(ValueError, match="each with a word"):
        find_notices(docs, [Notice("none", "--")])
