"""Operators that turn a raw corpus into training data for language models.

A documents DataFrame has an integer `doc_id` column and a `text` column. Both may contain nulls and duplicates.
Other columns are ignored or passed through, and are overwritten if they share a name with an output column.
"""
