"""Deduplication of long substrings: byte-level using suffix sorting, and word-level using FM-indexes."""
