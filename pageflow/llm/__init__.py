"""Preparing text collections for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``, ...):

- ``near_dedup``: groups of near-copies.
- ``secrets``: credentials left in texts.
- ``fingerprints``: order-sensitive fingerprints of documents.
- ``factorization``: a factorization machine over hashed terms; ``labels``: toxicity and quality,
  its two uses.
- ``licenses``: licence notices found in texts.
- ``token_counts``: token counts by a compiled tokenizer.
- ``decontamination``: benchmark passages found in, and cut from, training texts.
- ``subwords``: encoding to and decoding from subword ids.
- ``line_dedup``: boilerplate lines of a site.
- ``quality_rules``: a cascade of rules that reject poor documents.
- ``hard_negatives``: rows of other labels that score nearly as high as an anchor's own.
- ``manifest``: one digest for a whole table, and proofs for its rows.

``jobs`` applies them to the tables of a data folder.
"""
