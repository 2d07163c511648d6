"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators preserve all input
rows and columns, and an added column overwrites any input column with the same name.
"""
