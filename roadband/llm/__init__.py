"""Operators that prepare text and embeddings for language model training. The rest of the library does not use them.

All operators follow these conventions:

- Columns that an operator does not read are never modified, regardless of their names.
- Output columns replace input columns with the same name.
- Results are independent of row order and partitioning, so tasks are safe to retry.
"""
