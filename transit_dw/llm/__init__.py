"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own DataFrame interface, and at its end a thin job of
``(spark, source_dir)`` that applies it to the whole table it is meant for.
"""
