"""Tests for main text extraction on stored pages and held-out synthetic layouts."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from moodatlas.llm import main_content, queries
from moodatlas.llm.main_content import (
    Weights,
    best_region,
    extract_main_text,
    fit_weights,
    main_text,
    scored_tokens,
)
from moodatlas.llm.page_layouts import generate_page, generate_synthetic_pages
from tests.llm.sample_pages import LAYOUTS, MENU, PAGES, STORY
from tests.llm.support import (
    assert_clashing_columns_preserved,
    write_data_dir,
    create_corpus_df,
    prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_by_key, collect_rows

FRAGMENTS = "< > </ <p <li> </a> <a> <td> </p> <div <nav> <!-- <script> = ' &# w /> <article> <h1> </h1> <main> <form>"


@pytest.fixture(scope="module")
def weights(spark) -> Weights:
    return fit_weights(generate_synthetic_pages(spark))


def extract_main_texts(spark, input_dir, pages) -> list[str]:
    rows = [(n, None, page) for n, page in enumerate(pages)]
    return [
        row.text
        for row in sorted(
            queries.page_main_texts(
                spark, write_data_dir(input_dir, pages=rows)
            ).collect()
        )
    ]


@given(st.lists(st.integers(-9, 9), max_size=30))
def test_best_region_finds_maximum_subarray(scores):
    start, end = best_region(scores)
    boundaries = range(len(scores) + 1)
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for a in boundaries for b in boundaries
    )


def test_extracts_article_text_from_stored_pages(spark, data_dir):
    actual = collect_by_key(queries.page_main_texts(spark, data_dir), "page_id")
    for page_id, url, page in read_table_rows(data_dir, "pages"):
        article = (
            (page or "")
            .partition("<article>")[2]
            .partition("</article>")[0]
            .replace("<b>", "")
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert tuple(actual[page_id]) == (page_id, url, text, len(text))


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_main_text_from_handwritten_pages(weights, name):
    page, expected_lines = PAGES[name]
    assert main_text(page, weights).split("\n") == expected_lines


def test_precision_and_recall_on_held_out_synthetic_pages(weights):
    n_correct = n_extracted = n_expected = 0
    for page, text in (generate_page(f"held out {n}") for n in range(400)):
        lines = set(main_text(page, weights).split("\n"))
        n_correct += sum(
            len(line.split()) for line in lines.intersection(text.split("\n"))
        )
        n_extracted = n_extracted + sum(len(line.split()) for line in lines)
        n_expected = n_expected + len(text.split())
    assert n_correct / n_expected > 0.98 and n_correct / n_extracted > 0.97


def test_extracts_text_from_highest_scoring_region(spark, tmp_path, weights):
    expected = []
    for page in LAYOUTS.values():
        tokens = list(scored_tokens(page, weights))
        assert all(
            score > 0 if i % 3 == 1 else score <= 0
            for i, (score, _) in enumerate(tokens)
        )
        regions = (
            tokens[start:end] for end in range(len(tokens) + 1) for start in range(end)
        )
        best = max(regions, key=lambda region: sum(score for score, _ in region))
        expected.append("\n".join(text for _, text in best if text))
    assert (
        extract_main_texts(spark, tmp_path, LAYOUTS.values())
        == expected
        == ["\n".join(PAGES[name][1]) for name in LAYOUTS]
    )


@pytest.mark.parametrize(
    ("step", "stand_in"),
    [
        ("best_region", lambda scores: (0, None)),
        ("fit_weights", lambda pages: Weights({}, {})),
    ],
)
def test_extraction_degrades_without_region_search_or_training(
    spark, tmp_path, monkeypatch, step, stand_in
):
    monkeypatch.setattr(main_content, step, stand_in)
    texts = extract_main_texts(spark, tmp_path, LAYOUTS.values())
    assert (
        sum(text.split("\n") != PAGES[name][1] for name, text in zip(LAYOUTS, texts))
        >= 5
    )


def test_handles_html_entities_inline_markup_and_whitespace(weights):
    page = "<article><p> a&amp;b &lt;p&gt;\n\t<b>bo</b>ld&nbsp;<a href=x>link</a> &#x1F600; 1 < 2 </p><ul><li>x<li>y"
    assert main_text(page, weights) == "a&b <p> bold link 😀 1 < 2\nx\ny"


@given(st.lists(st.sampled_from(FRAGMENTS.split())))
def test_malformed_markup_does_not_raise(weights, fragments):
    assert "\n\n" not in main_text("".join(fragments), weights)


def test_training_labels_determine_selected_region(spark):
    page = f"<blockquote>{prose(1, 30)}</blockquote>{MENU}<pre>{prose(2, 30)}</pre>"
    for seed in (1, 2):
        rows = [(page, prose(seed, 30))] * 20 + [(None, "text"), (page, None)]
        fitted_weights = fit_weights(
            spark.createDataFrame(rows, "html string, text string")
        )
        assert main_text(page, fitted_weights) == prose(seed, 30)


def test_handles_edge_case_long_and_duplicate_pages(spark, tmp_path):
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        "just text": "just text",
        "<div>" * 50_000 + "deep": "deep",
        "<article>" + "<p>on and on" * 30_000: "\n".join(["on and on"] * 30_000),
    }
    rows = [(n or None, None, page) for n, page in enumerate(cases)] * 2
    actual = collect_rows(
        queries.page_main_texts(spark, write_data_dir(tmp_path, pages=rows))
    )
    assert sorted(actual, key=str) == sorted(
        ((n, None, cases[p], len(cases[p])) for n, _, p in rows), key=str
    )


def test_preserves_extra_columns_and_handles_empty_tables(spark, tmp_path, weights):
    pages = with_clashing_columns(
        create_corpus_df(spark, "pages", [(1, "u", STORY)])
    ).selectExpr("*", "1 AS text")
    assert_clashing_columns_preserved(extract_main_text(pages, weights))
    assert fit_weights(generate_synthetic_pages(spark, 0)) == ({}, {})
    assert queries.page_main_texts(spark, write_data_dir(tmp_path)).count() == 0
