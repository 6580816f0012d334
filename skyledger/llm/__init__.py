"""Operators that turn a text corpus into training data for language models.

They take a DataFrame with ``doc_id`` (an integer) and ``text``; other columns may have any names. Null text is treated
as an empty string. There are two kinds of operator:

* Row-level operators (quality, toxicity, token counts, fingerprints, surrogates, token files) keep every row,
  including those with duplicate or null ids. Their output columns overwrite existing columns of the same name.
* Cross-document operators (repeated passages, near duplicates, decontamination, mixing) follow
  ``corpus.deduplicate_by_doc_id``: rows with a null id are dropped, and rows that share an id count as one document.

Nothing else in the library depends on this package.
"""
