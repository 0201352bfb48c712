"""Operators that prepare text and embeddings for training language models.

Deduplication, decontamination, quality and toxicity filters, language
identification, mixing and sharding. Each operator takes and returns a
DataFrame; ``queries`` applies them to whole tables.
"""
