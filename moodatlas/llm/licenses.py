"""Detect short licence notices in text, tolerating typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, so any match contains at least one seed exactly
(Wu and Manber, 1992). An Aho-Corasick automaton finds all seeds in a single pass, and fuzzy matching
only runs on a small window around each seed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from moodatlas.functions.sql import quoted
from moodatlas.llm.frames import with_struct_fields
from moodatlas.llm.words import normalise_text, word_bounds

# Minimum length at which a word in a licence name is allowed one edit.
_LONG_NAME_LENGTH = 6

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


@dataclass(frozen=True)
class Notice:
    """A ``phrase`` that identifies the licence ``label``, allowing one edit per ``chars_per_edit`` characters.

    ``name`` lists the words in the phrase that distinguish this licence from others. Short name words and
    numbers must match exactly, since BSL is not a typo of BSD. A longer name word may use one of the edits.
    """

    label: str
    phrase: str
    name: str = ""
    chars_per_edit: int = 10


# Standard short-form notices for common licences.
BASE_NOTICES = (
    Notice("mit", "under the mit license", "mit"),
    Notice("apache-2", "apache license version 2", "apache"),
    Notice("cc-by-nc", "cc by nc"),
)
_ABBREVIATIONS = "agpl bsd bsl cddl epl eupl gpl isc lgpl mpl ofl sspl zlib".split()
DEFAULT_NOTICES = (
    *BASE_NOTICES,
    *(Notice(name, f"under the {name} license", name) for name in _ABBREVIATIONS),
    Notice("agpl", "gnu affero general public license", "gnu affero"),
    Notice("all-rights-reserved", "all rights reserved", "all"),
    Notice("apache-2", "spdx license identifier apache 2", "apache"),
    Notice(
        "bsd", "redistribution and use in source and binary forms", chars_per_edit=16
    ),
    Notice("busl", "business source license", "business"),
    Notice("cc-by", "cc by 4 0"),
    Notice(
        "cc-by-nc", "creative commons attribution noncommercial", "noncommercial", 14
    ),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike", "sharealike"),
    Notice("cc0", "cc0 1 0 universal", "cc0"),
    Notice("epl", "eclipse public license", "eclipse"),
    Notice("gpl", "gnu general public license", "gnu"),
    Notice("lgpl", "gnu lesser general public license", "gnu lesser"),
    Notice("mit", "permission is hereby granted free of charge", chars_per_edit=14),
    Notice("mit", "spdx license identifier mit", "mit"),
    Notice("mpl", "mozilla public license", "mozilla"),
    Notice("ofl", "sil open font license", "font"),
)


def find_notices(
    docs: DataFrame, notices: Sequence[Notice] = DEFAULT_NOTICES, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``notices`` (the matches in text order) without a shuffle.

    Texts and phrases are normalised to space-separated words before matching. A word is a sequence of ASCII
    letters, digits and any non-ASCII characters, with A-Z lowercased. A match spans whole words and respects
    the edit limits of its :class:`Notice`. It contains ``label``, ``phrase``, ``edits``, the index of its first
    ``word``, and ``start`` and ``end`` as code point offsets into the original text.

    Every exact match is reported. A fuzzy match is dropped if it overlaps a match with fewer edits,
    or an earlier match with the same number. Null or empty text has no words and no matches.

    Returns one row per input row, regardless of text length or duplicates, so empty input gives empty
    output. Existing ``n_words`` and ``notices`` columns are overwritten; all others are preserved.
    """
    matcher = _NoticeMatcher(notices)

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [matcher.scan(text.as_py() or b"") for text in texts], _RESULT_TYPE
        )

    return with_struct_fields(
        docs, scan_texts(col(quoted(text_col)).cast("binary")), "n_words", "notices"
    )


class _NoticeMatcher:
    """Matches notices using a shared seed automaton and one regex per notice and edit distance."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = tuple(notices)
        self.phrases = [
            b" ".join(normalise_text(notice.phrase.encode()).split()).decode()
            for notice in notices
        ]
        if (
            not self.phrases
            or not all(self.phrases)
            or any(notice.chars_per_edit < 2 for notice in notices)
        ):
            raise ValueError(
                "There must be notices, each with a word and at least two characters per edit."
            )
        self.patterns, self.by_parts = [], list(
            map(_compile_segmented_pattern, notices, self.phrases)
        )
        self.seeds = ahocorasick.Automaton()
        for index, (notice, phrase) in enumerate(zip(notices, self.phrases)):
            n_seeds = len(phrase) // notice.chars_per_edit + 1
            literal = regex.escape(phrase)
            self.patterns.append(
                [
                    regex.compile(f" ((?:{literal}){{e<={edits}}}) ")
                    for edits in range(n_seeds)
                ]
            )
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed = phrase[start:end]
                self.seeds.add_word(seed, [*self.seeds.get(seed, []), (index, end)])
        self.seeds.make_automaton()

    def scan(self, text: bytes) -> dict:
        normalised = normalise_text(text)
        words = normalised.split()
        line = b" ".join([b"", *words, b""]).decode(errors="replace")
        candidates = {
            (index, last + 1 - end)
            for last, entries in self.seeds.iter(line)
            for index, end in entries
        }
        verified = {
            match
            for index, start in candidates
            for match in self._verify(line, index, start)
        }
        if not verified:
            return {"n_words": len(words), "notices": []}

        covered, selected = np.zeros(len(line), bool), []
        for edits, start, end, index in sorted(verified):
            if not edits or not covered[start:end].any():
                covered[start:end] = True
                selected.append((start, end, index, edits))
        line_word_starts, _ = word_bounds(line)
        starts, ends = word_bounds(normalised.decode(errors="replace"))
        matches = []
        for start, end, index, edits in sorted(selected):
            start_word, end_word = np.searchsorted(line_word_starts, [start, end])
            notice = self.notices[index]
            matches.append(
                (
                    notice.label,
                    notice.phrase,
                    edits,
                    start_word,
                    starts[start_word],
                    ends[end_word - 1],
                )
            )
        return {"n_words": len(words), "notices": matches}

    def _verify(
        self, line: str, index: int, start: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(edits, start, end, index)`` for the notice's matches near ``start`` with the fewest edits."""
        phrase = self.phrases[index]
        margin = len(self.patterns[index])
        for edits, pattern in enumerate(self.patterns[index]):
            matches = pattern.finditer(
                line,
                max(0, start - margin),
                start + len(phrase) + margin,
                overlapped=True,
            )
            if spans := [
                match.span(1)
                for match in matches
                if self.by_parts[index].fullmatch(match[0])
            ]:
                yield from ((edits, *span, index) for span in spans)
                return


def _compile_segmented_pattern(notice: Notice, phrase: str) -> "regex.Pattern":
    """Compile the space-padded phrase with a separate edit limit per name word, number and remaining segment."""
    name_words = normalise_text(notice.name.encode()).decode().split()
    padded = f" {phrase} "
    parts = []
    offset = 0
    max_edits = len(phrase) // notice.chars_per_edit
    for word in regex.finditer("[^ ]+", padded):
        if word[0].isdigit() or word[0] in name_words:
            literal = regex.escape(word[0])
            require_exact = word[0].isdigit() or len(word[0]) < _LONG_NAME_LENGTH
            parts.append(
                f"(?:{regex.escape(padded[offset : word.start()])}){{e<={max_edits}}}"
            )
            parts.append(
                f"(?<= ){literal}(?= )"
                if require_exact
                else f"(?:(?:{literal}){{e<=1}})"
            )
            offset = word.end()
    return regex.compile(
        "".join(parts) + f"(?:{regex.escape(padded[offset:])}){{e<={max_edits}}}"
    )
