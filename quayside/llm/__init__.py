"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and a thin
query function of ``(spark, root)`` that applies it to a whole table under
``root``.  Nothing outside this package depends on it.
"""
