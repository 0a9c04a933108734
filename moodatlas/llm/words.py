"""Offset-preserving text normalisation and tokenisation for search.

A word is a run of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. Normalisation
maps bytes one to one, so each word has the same offset in the normalised text as in the original.
"""

import string

import numpy as np

_NORMALISATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()


def normalise_text(text: bytes) -> bytes:
    """Lowercase A-Z in UTF-8 text and replace each non-word byte with a space."""
    return text.translate(_NORMALISATION_TABLE)


def word_bounds(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the space-delimited words, in code points."""
    in_word = np.frombuffer(text.encode("utf-32-le"), "<u4") != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def lower_ascii(text_expr: str) -> str:
    """Build a SQL expression that lowercases A-Z and leaves all other characters unchanged."""
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def split_words(text_expr: str) -> str:
    """Build a SQL expression that splits text into an array of words, consistent with :func:`normalise_text`."""
    return rf"regexp_extract_all({lower_ascii(text_expr)}, r'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+', 0)"
