"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents or pages and the thin
query ``(spark, source_dir)`` that applies it to the whole table. Operators
select the columns they need under names of their own, so extra columns of the
input never clash with theirs.
"""
