"""Operators that turn a raw text corpus into training data for language models.

Each module defines one operator, which takes and returns DataFrames; ``queries`` applies them to a
directory of tables. Nothing else in the library depends on this subpackage.
"""
