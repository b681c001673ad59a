"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and a thin job
``(spark, root)`` that applies it to a whole table of a folder of exports.
Nothing outside this subpackage imports it.
"""
