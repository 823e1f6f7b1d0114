"""Operators for preparing language-model training data: main-text extraction,
deduplication, token counts, toxicity scores, secret scans, source mixing,
packing and exact vector search. Each takes and returns DataFrames."""
