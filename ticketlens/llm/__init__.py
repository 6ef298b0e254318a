"""Operators and jobs that prepare text for language-model training.

Each operator takes and returns DataFrames and keeps its own general interface;
the jobs in ``jobs`` apply them to the ``documents`` and ``pages`` tables.
"""
