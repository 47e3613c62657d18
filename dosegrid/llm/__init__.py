"""Operators that turn raw pages and documents into training data for language models.

Unless its docstring says otherwise, an operator returns one row per input row, with its output columns
appended to the input columns. An input column with the same name as an output column is replaced, all
others are passed through, and an empty input gives an empty result. IDs are integers. A *word* is a run
of characters other than the six ASCII whitespace characters.
"""
