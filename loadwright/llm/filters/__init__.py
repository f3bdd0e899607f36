"""Row-level filters for toxicity, benchmark contamination, PII and unwanted URLs."""
