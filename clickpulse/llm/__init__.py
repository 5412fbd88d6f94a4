"""Preparation of language-model training data on Spark DataFrames.

Scoring and filtering (``language_model``, ``toxicity``, ``url_filter``),
near-duplicate search (``shingle_join``, ``vector_dedup``), nearest neighbours
(``vector_search``), source mixing (``mixing``), token counts (``edit_counts``),
packing (``packing``) and chat repair (``chat``). ``queries`` applies each of
them to the stored tables under a folder.
"""
