"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame of documents (`doc_id`, `text`, for some
`source` or `lang`) and returns a DataFrame. `queries.py` applies each one,
with production settings, to the tables of a folder.
"""
