"""Tokenisers and a lexicon-free sentiment scorer."""

import os
import re
from collections.abc import Collection
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    replace,
    try_divide,
)

LETTER_RUN = r"\p{L}+"

_MAX_BRANCHING = 16


def words(text: Column) -> Column:
    """Extract maximal letter sequences from the lower-cased text. Null text gives an empty array."""
    return regexp_extract_all(_lower_or_empty(text), lit(LETTER_RUN), 0)


def normalise_sentiment_text(text: Column) -> Column:
    """Normalise text for the sentiment rules: lower-case it and split ``n't`` from the preceding word."""
    return replace(_lower_or_empty(text), lit("n't"), lit(" n't"))


def sentiment_tokens(text: Column, symbol_pattern: Column) -> Column:
    """Tokenise text from left to right for the sentiment rules.

    In order of precedence, a token is ``n't``, a match of ``symbol_pattern``, a sequence of letters,
    or ``!``. Other characters are skipped. ``symbol_pattern`` matches lexicon entries that contain a
    non-letter, such as emoticons, and is null if there are none.
    """
    pattern = concat_ws("|", lit("n't"), symbol_pattern, lit(LETTER_RUN), lit("!"))
    return regexp_extract_all(normalise_sentiment_text(text), pattern, 0)


def longest_of(choices: Collection[str]) -> str:
    """Build a longest-match regex for any number of literal strings.

    The regex is structured as a trie, so matching takes a few steps per character instead of one
    per choice.
    """
    choices = sorted(set(choices))
    prefix = os.path.commonprefix(choices)
    if prefix or len(choices) == 1:
        suffixes = [choice[len(prefix) :] for choice in choices]
        return re.escape(prefix) + (longest_of(suffixes) if len(suffixes) > 1 else "")
    if not choices[0]:
        return f"(?:{longest_of(choices[1:])})?"
    branches = [list(branch) for _, branch in groupby(choices, itemgetter(0))]
    first_chars = [re.escape(branch[0][0]) for branch in branches]
    if len(branches) <= _MAX_BRANCHING:
        return f"(?=[{''.join(first_chars)}])(?:{'|'.join(map(longest_of, branches))})"
    mid = len(branches) // 2
    split_idx = choices.index(branches[mid][0])
    left_pattern = f"(?=[{first_chars[0]}-{first_chars[mid - 1]}]){longest_of(choices[:split_idx])}"
    return f"(?:{left_pattern}|(?=[{first_chars[mid]}-{first_chars[-1]}]){longest_of(choices[split_idx:])})"


def emoticon_balance(text: Column) -> Column:
    """Score a text as (smiles - frowns) / (smiles + frowns), or 0 if it has neither."""
    smiles = regexp_count(text, lit(r":\)"))
    frowns = regexp_count(text, lit(r":\("))
    return coalesce(try_divide(smiles - frowns, smiles + frowns), lit(0.0))


def _lower_or_empty(text: Column) -> Column:
    return lower(coalesce(text, lit("")))
