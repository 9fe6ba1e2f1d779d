"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface, and a job ``(spark, tables_root)`` that
applies it to the whole ``documents`` table. Nothing else in finlake imports this subpackage.
"""
