"""Operators that prepare text corpora and conversations for language-model training.

Each module holds one operator, usable on any DataFrame with the columns it
names, and a function of ``(spark, tables_dir)`` that applies it to a whole
table. Nothing outside this package imports it.
"""
