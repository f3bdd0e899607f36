"""Structured Streaming versions of the batch loads. All accept late data and resume from their checkpoints.

Without a watermark, Spark can never evict streaming state, so the target table holds the state instead:
each micro-batch is merged into the partitions it affects.
"""
