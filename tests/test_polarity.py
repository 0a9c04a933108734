"""Test sentiment scoring. All lexicon entries and texts are synthetic."""

import random

import pandas as pd
import pytest
import regex
from pyspark.sql.functions import pandas_udf

from moodatlas.functions.text import emoticon_balance
from moodatlas.operators.polarity import Lexicon, score_with
from moodatlas.session import ROWS_PER_TASK_KEY
from moodatlas.sources.tables import SCHEMAS
from tests import brute_force
from tests.samples import create_jvm_df
from tests.support import assert_rows_equal, settings

LEXICON = {
    "good": (0.5, 1.0, False),
    "bad": (-0.7, 3.0, False),
    "flat": (0.0, 1.0, False),
    "très": (0.1, 2.0, True),
    "very": (0.25, 1.5, True),
    "never": (-0.1, 0.5, True),
    "so-so": (0.05, 1.0, False),
    ":)": (0.5, 1.0, False),
    ":))": (0.75, 1.0, False),
    ":d": (1.0, 1.0, False),
    "^_^": (0.6, 1.0, False),
    r"\o/": (0.9, 1.0, False),
}


def lexicon(spark, entries=LEXICON):
    return Lexicon(
        create_jvm_df(
            spark,
            [(word, *entry) for word, entry in entries.items()],
            SCHEMAS["lexicon"],
        )
    )


def create_texts_df(spark, texts):
    return create_jvm_df(spark, [(text,) for text in texts], "text string")


def generate_random_texts():
    tokens = [
        *LEXICON,
        "not",
        "no",
        "isn't",
        "!",
        "!",
        "GOOD",
        "TRÈS",
        ":D",
        "table",
        "7",
        "😀",
        "é",
        "добро",
    ]
    rng = random.Random(3)
    return [None, "", " \n", "flat" + "!" * 4000, "filler " * 5000 + "very good"] + [
        "".join(
            rng.choice(tokens) + rng.choice([" ", " ", " ", ", ", "\n", ""])
            for _ in range(i % 14)
        )
        for i in range(600)
    ]


def test_scores_match_worked_examples(spark):
    expected = [
        ("good", 1, 0.5),
        ("very good", 1, 0.75),
        ("not good", 1, -0.25),
        ("not very good", 1, -1 / 6),
        ("It isn't... good", 1, -0.25),
        ("good!", 1, 0.625),
        ("not good!!!!", 1, -0.5),
        ("very! good", 2, (0.3125 + 0.5) / 2),
        ("very very good :)))", 2, 0.75),
        ("! table", 0, 0.0),
    ]
    assert_rows_equal(
        lexicon(spark).score(create_texts_df(spark, [row[0] for row in expected])),
        expected,
    )


def test_rule_based_scores_match_brute_force(spark, any_size):
    texts = generate_random_texts()
    expected = [(text, *brute_force.polarity(text, LEXICON)) for text in texts]
    assert_rows_equal(lexicon(spark).score(create_texts_df(spark, texts)), expected)


def test_plain_scores_and_occurrences_match_brute_force(spark, any_size):
    texts = generate_random_texts()
    expected_scores = []
    expected_occurrences = []
    for text in texts:
        words = regex.findall(r"\p{L}+", (text or "").lower())
        matches = [(text, word, LEXICON[word][0]) for word in words if word in LEXICON]
        expected_scores.append(
            (
                text,
                len(words),
                len(matches),
                sum(match[2] for match in matches) / max(len(matches), 1),
            )
        )
        expected_occurrences += matches
    scorer = lexicon(spark)
    texts_df = create_texts_df(spark, texts)
    assert_rows_equal(scorer.plain_score(texts_df), expected_scores)
    assert_rows_equal(scorer.occurrences(texts_df), expected_occurrences)


@pytest.mark.parametrize("rows_per_task", ["100000", "1000"])
def test_large_symbol_lexicon_scores_match_brute_force(spark, rows_per_task):
    rng = random.Random(5)
    symbols = {chr(code_point) for code_point in range(0x1F300, 0x1F650)}
    while len(symbols) < 20_000:
        symbol = "".join(rng.choices(r"abé -.\[|^$*😀", k=rng.randint(2, 7)))
        symbols |= set() if symbol.isalpha() else {symbol}
    entries = {
        symbol: (rng.uniform(-1, 1), 1.0, False) for symbol in sorted(symbols)
    } | LEXICON
    texts = [
        "".join(rng.choices(list(entries), k=4)) + " not good" for _ in range(60)
    ] + [None, ""]
    expected = [(text, *brute_force.polarity(text, entries)) for text in texts]
    with settings(spark, {ROWS_PER_TASK_KEY: rows_per_task}):
        assert_rows_equal(
            lexicon(spark, entries).score(create_texts_df(spark, texts)), expected
        )


def test_empty_lexicon_scores_zero(spark):
    assert_rows_equal(
        lexicon(spark, {}).score(create_texts_df(spark, ["not good!"])),
        [("not good!", 0, 0.0)],
    )


def test_score_with_accepts_custom_scorers(spark):
    @pandas_udf("long")
    def text_length_udf(texts: pd.Series) -> pd.Series:
        return texts.str.len()

    texts_df = create_texts_df(spark, [":) :)) :(", "plain"])
    assert_rows_equal(
        score_with(texts_df, emoticon_balance), [(":) :)) :(", 1 / 3), ("plain", 0.0)]
    )
    assert_rows_equal(
        score_with(texts_df, text_length_udf), [(":) :)) :(", 9.0), ("plain", 5.0)]
    )
