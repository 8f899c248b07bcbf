"""Operators that turn raw text into training data for language models.

Spark handles partitioning, shuffles, joins and aggregations. Within a task, text is processed as Arrow and NumPy arrays.
The rest of the library does not depend on this package.
"""
