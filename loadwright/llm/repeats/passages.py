"""Split texts into passages so that identical windows always belong to passages with the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the n-gram of `lead` tokens with the smallest hash, which
depends only on the window's contents. A passage is a maximal run of consecutive windows that share an anchor. Every
window therefore belongs to exactly one passage, and a single shuffled row represents dozens of windows.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import hash_ngrams, find_run_starts, sliding_min
from loadwright.llm.batches import flatten_bytes, iter_text_chunk_slices
from loadwright.llm.words import Words

# A piece is a substring of a document, along with the token positions where it occurs in that document.
PIECE_SCHEMA = "doc_id bigint, row_key bigint, starts array<bigint>, data binary"
PIECE_FIELDS = {
    "doc_id": pa.int64(),
    "row_key": pa.int64(),
    "starts": pa.list_(pa.int64()),
    "data": pa.binary(),
}

WINDOWS_PER_BATCH = 2**15
POSITION_MASK = np.uint64(2**28 - 1)


@dataclass(frozen=True)
class TokenWindows:
    """Sliding windows of `length` tokens with anchors of `lead` tokens. Tokens are words if `of_words`, else bytes."""

    length: int
    lead: int
    of_words: bool

    def locate(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each passage's row, token offset in that row, anchor position and hash, and byte range in `texts`."""
        words = Words.of(texts) if self.of_words else None
        tokens, offsets = (
            (words.hashes, words.bounds) if words else flatten_bytes(texts)
        )
        start, anchor, fingerprint = self._anchor_runs(tokens)
        row = np.searchsorted(offsets, anchor, "right") - 1
        stop = np.minimum(
            np.append(start + self.length - 1, len(tokens))[1:], offsets[row + 1]
        )
        start = np.maximum(start, offsets[row])
        has_full_window = stop - start >= self.length
        row = row[has_full_window]
        start = start[has_full_window]
        stop = stop[has_full_window]
        return {
            "row": row,
            "first": start - offsets[row],
            "anchor": anchor[has_full_window] - start,
            "fingerprint": fingerprint[has_full_window],
            "begin": words.starts[start] if words else start,
            "end": words.ends[stop - 1] if words else stop,
        }

    def _anchor_runs(self, tokens: np.ndarray) -> np.ndarray:
        """Return the first window, anchor position and anchor hash for each run of windows sharing an anchor."""
        batch_runs = [np.zeros((3, 0), np.int64)]
        for offset in range(0, len(tokens) - self.length + 1, WINDOWS_PER_BATCH):
            hashes = hash_ngrams(
                tokens[offset : offset + WINDOWS_PER_BATCH + self.length - 1], self.lead
            )
            packed_keys = hashes & ~POSITION_MASK | np.arange(
                len(hashes), dtype=np.uint64
            )
            minimizers = sliding_min(packed_keys, self.length - self.lead + 1)
            run_starts = find_run_starts(minimizers)
            anchor = (minimizers[run_starts] & POSITION_MASK).astype(np.int64)
            batch_runs.append(
                np.stack(
                    [
                        offset + run_starts,
                        offset + anchor,
                        hashes[anchor].view(np.int64),
                    ]
                )
            )
        runs = np.concatenate(batch_runs, axis=1)
        return runs[:, find_run_starts(runs[1])]


def find_singleton_anchors(pieces: DataFrame, windows: TokenWindows) -> DataFrame:
    """Collect anchors that occur once across all pieces into `lone`, per row_key. Their windows have no duplicates."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunk_slices(batch["data"]):
                passages = windows.locate(batch["data"][chunk])
                row_keys = batch["row_key"][chunk].take(passages["row"])
                yield pa.record_batch(
                    {"row_key": row_keys, "fingerprint": passages["fingerprint"]}
                )

    anchors_df = pieces.select("row_key", "data").mapInArrow(
        extract_anchors, "row_key bigint, fingerprint bigint"
    )
    counts_df = anchors_df.groupBy("fingerprint").agg(
        F.count("*").alias("uses"), F.min("row_key").alias("row_key")
    )
    singletons_df = counts_df.filter("uses = 1").repartition("row_key")
    return singletons_df.groupBy("row_key").agg(
        F.collect_list("fingerprint").alias("lone")
    )


def extract_passages(pieces: DataFrame, windows: TokenWindows) -> DataFrame:
    """Split `pieces` into passages, skipping those whose anchor is in the piece's nullable `lone` list.

    The output has the piece schema plus the anchor's position and fingerprint. Duplicate passages within a piece
    are collapsed into one row, which keeps the output small for long runs of the same token.
    """
    passage_type = pa.struct(
        PIECE_FIELDS | {"anchor": pa.int32(), "fingerprint": pa.int64()}
    )

    def extract_from_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        passages = windows.locate(batch["data"])
        mask = ~np.isin(
            passages["fingerprint"], pc.list_flatten(batch["lone"]).to_numpy()
        )
        data = flatten_bytes(batch["data"])[0].tobytes()
        doc_ids, row_keys, starts = (
            batch[name].to_pylist() for name in ("doc_id", "row_key", "starts")
        )
        occurrences = defaultdict(list)
        for row, offset, anchor, fingerprint, begin, end in zip(
            *(passages[name][mask].tolist() for name in passages)
        ):
            occurrences[row, data[begin:end], anchor, fingerprint] += [
                start + offset for start in starts[row]
            ]
        rows = [
            (doc_ids[row], row_keys[row], positions, *passage)
            for (row, *passage), positions in occurrences.items()
        ]
        return pa.RecordBatch.from_struct_array(pa.array(rows, passage_type))

    def extract_from_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            extract_from_batch(batch[chunk])
            for batch in batches
            for chunk in iter_text_chunk_slices(batch["data"])
        )

    return pieces.mapInArrow(
        extract_from_partition, f"{PIECE_SCHEMA}, anchor int, fingerprint bigint"
    )
