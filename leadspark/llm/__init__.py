"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and, where a
whole-table job exists, a ``..._job(spark, folder)`` function that applies it
to the ``documents`` or ``pages`` table of a folder.
"""
