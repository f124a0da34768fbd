"""Operators that turn a document corpus into training data for language models.

Each operator takes a DataFrame with a few required columns, usually `doc_id` and `text`, and adds
its output columns. Other columns pass through unless an output column has the same name, in which
case they are overwritten.
"""
