"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage. Each operator reads only the specified
columns, so other input columns may have any name.
"""
