"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames and keeps whole texts; the named
jobs over the corpus tables are in ``jobs``.  Two kinds of work occur:

* Relational work (templates, decontamination, URL rules, linking, counting)
  is built from Spark SQL expressions, joins and aggregations.
* Work inside one text (tokenising, hashing, parsing, model arithmetic) runs
  in Arrow batches inside tasks, one text at a time.
"""
