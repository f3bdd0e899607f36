"""Similarity search: Jaccard similarity of shingles for text, and inner product for vectors."""
