"""Operators that turn a text corpus into training data for language models.

Each operator takes a DataFrame with a text column and, unless documented otherwise, returns the same rows with
additional columns. Existing columns pass through unchanged unless an output column of the same name replaces them.
"""
