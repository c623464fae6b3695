"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its general interface, and a thin query of (spark, data folder) that applies it to
a whole table. Text columns may hold nulls; every docstring says what comes of them.
"""
