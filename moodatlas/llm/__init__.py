"""Operators that turn web pages, documents and embeddings into language-model training data.

Nothing else in the library depends on this package. Unless an operator documents otherwise:

- null text is treated as empty, and texts are never truncated;
- duplicate rows each get their own result, and empty input produces empty output;
- an output column replaces any input column of the same name, and all other columns pass
  through unchanged, regardless of their names.
"""
