"""Operators that turn a raw corpus into training data for language models.

They take DataFrames with an integer id and a text column, and handle edge cases consistently:

- Null text is treated as an empty string, and long texts are never truncated.
- Every input row produces one output row, including duplicates and rows with a null id. When
  selecting the smallest id, nulls sort last.
- Empty input produces an empty result with the usual schema.
- An operator that adds columns overwrites any with the same names and preserves the rest.

Nothing else in the library imports this package.
"""
