"""Preparing text corpora for language-model training.

One module per job: sharding, toxicity scoring, licence scans, a tokenised
binary store, token counts, source mixing, exact and near-duplicate removal,
benchmark decontamination, URL filtering, vector clustering, main text of web
pages and the tree of shared conversation prefixes. ``jobs`` applies each of them to
the tables of a data folder.
"""
