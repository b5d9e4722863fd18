"""Preparation of text corpora for language models: one operator per module.

``queries`` applies each operator to a folder of tables. Every operator takes
and returns DataFrames; work tables go below ``spark.checkpoint.dir``.
"""
