"""Preparation of training text: cleaning, deduplication, filtering, packing and sharding of document corpora."""
