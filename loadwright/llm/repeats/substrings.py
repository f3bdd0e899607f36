"""Substring deduplication: remove word sequences that already occur in a document with a smaller id."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadwright.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
)
from loadwright.llm.repeats.buckets import BucketMatches, remove_duplicate_spans
from loadwright.llm.repeats.fm_index import FmIndex
from loadwright.llm.repeats.passages import TokenWindows


def remove_seen_words(
    docs: DataFrame, min_words: int = 50, shard_passages: int = 10_000
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that also occurs in a document with a smaller doc_id.

    Words are split on ASCII whitespace and compared without normalisation. The corpus is sharded by content, with
    about `shard_passages` passages per shard, so each passage is only searched in the one shard that can contain
    a match. Within that shard, backward search in an FM-index computes its matching statistics against earlier
    documents, and matches of at least `min_words` words are reported.

    Adds n_words, `removed` (maximal word ranges, end exclusive) and `kept` (remaining words joined by single spaces).
    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows with a
    null id are excluded from matching on both sides. Empty input produces empty output.
    """
    sort_keys = ["fingerprint", "doc_id", "row_key"]
    deduped_df = remove_duplicate_spans(
        docs, min_words, True, sort_keys, _match_shard, shard_passages
    )
    return deduped_df.withColumn("kept", deduped_df["kept"].cast("string"))


def _match_shard(
    passages: pa.RecordBatch, windows: TokenWindows, has_boundaries: bool
) -> BucketMatches:
    valid_rows = np.flatnonzero(passages["doc_id"].is_valid())
    if not len(valid_rows):
        return BucketMatches(valid_rows, valid_rows, valid_rows, [])
    passages = passages.take(valid_rows)
    statistics, lengths = _compute_matching_statistics(passages)

    # Group each passage's windows into runs that are either all duplicates or all new.
    window_counts = lengths - windows.length + 1
    is_duplicate = (
        statistics[concat_ranges(lengths_to_offsets(lengths)[:-1], window_counts)]
        >= windows.length
    )
    window_to_passage = lengths_to_parent_indices(window_counts)
    run_starts = find_run_starts(2 * window_to_passage + is_duplicate)
    passage_idx = window_to_passage[run_starts]
    is_dup_run = is_duplicate[run_starts]
    begin = run_starts - lengths_to_offsets(window_counts)[passage_idx]
    end = begin + np.diff(run_starts, append=len(is_duplicate)) + windows.length - 1

    unresolved = []
    if has_boundaries:
        fingerprints = passages["fingerprint"].to_numpy()
        at_boundary = (fingerprints == fingerprints.min()) | (
            fingerprints == fingerprints.max()
        )
        for run in np.flatnonzero(at_boundary[passage_idx] & ~is_dup_run):
            words = passages["data"][passage_idx[run]].as_py().split()
            unresolved.append(
                (
                    valid_rows[passage_idx[run]],
                    begin[run],
                    b" ".join(words[begin[run] : end[run]]),
                )
            )
    return BucketMatches(
        valid_rows[passage_idx[is_dup_run]],
        begin[is_dup_run],
        end[is_dup_run],
        unresolved,
    )


def _compute_matching_statistics(
    passages: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest match length against earlier documents at each word position, and the passage lengths.

    Identical passages are indexed once and queried at most twice: for their first document, and for all later ones.
    """
    dict_encoded = passages["data"].dictionary_encode()
    text_ids = dict_encoded.indices.to_numpy().astype(np.int64)
    words = pc.ascii_split_whitespace(
        dict_encoded.dictionary.cast(pa.binary()).view(pa.string())
    )
    tokens = words.flatten().dictionary_encode().indices.to_numpy()
    lengths = words.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(lengths)
    doc_ranks = np.unique(passages["doc_id"].to_numpy(), return_inverse=True)[1]
    min_ranks = np.full(len(lengths), len(doc_ranks))
    np.minimum.at(min_ranks, text_ids, doc_ranks)
    index = FmIndex(tokens, offsets, min_ranks)

    query_keys, query_idx = np.unique(
        2 * text_ids + (doc_ranks > min_ranks[text_ids]), return_inverse=True
    )
    pattern_ids, is_later = np.divmod(query_keys, 2)
    query_offsets = lengths_to_offsets(lengths[pattern_ids])
    statistics = index.matching_statistics(
        tokens[concat_ranges(offsets[pattern_ids], lengths[pattern_ids])],
        query_offsets,
        min_ranks[pattern_ids] + is_later,
    )
    return (
        statistics[concat_ranges(query_offsets[query_idx], lengths[text_ids])],
        lengths[text_ids],
    )
