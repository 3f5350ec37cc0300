"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator with its general interface and one job of
``(spark, tables_dir)`` that applies it to a whole table.
"""
