"""Prepare text corpora for language model training: filtering, deduplication, packing and output.

Document operators take a DataFrame with an integer `doc_id` column and a `text` column. They all
handle edge cases as described in `corpus.documents`.
"""
