"""Multi-pass partitioning of passages into size-bounded buckets, so that identical windows are eventually co-located.

Buckets are range partitions with sampled boundaries, so a skewed anchor (even one shared by a third of the corpus)
simply spans many buckets. Each bucket resolves what it can locally and emits the few windows that may have a match
in another bucket. A final pass partitions those by anchor. Before that, as long as any anchor has too many of them
to fit in one bucket, they are split again using longer anchors, which breaks up the hot keys.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import lengths_to_parent_indices
from loadwright.llm.batches import flatten_lists, build_list_array
from loadwright.llm.frames import (
    IntermediateTables,
    prepare_for_python_udf,
    row_key,
    text_bytes,
)
from loadwright.llm.repeats.passages import (
    PIECE_SCHEMA,
    PIECE_FIELDS,
    TokenWindows,
    extract_passages,
    find_singleton_anchors,
)
from loadwright.sources.small import union_all

# Anchor length as a fraction of the window, per pass. After the last, an anchor has about one piece left per bucket.
ANCHOR_SHARES = (1 / 3, 3 / 4, 1)
# Above this many buckets, each task sorts its partition and processes it one bucket at a time.
MAX_TASKS = 50_000


@dataclass(frozen=True)
class BucketMatches:
    """Duplicate spans found in a bucket. Token positions are relative to the start of the passage in row `row`.

    Tokens `begin` to `end` are marked for removal. `unsettled` holds the unresolved (row, first token, bytes)
    entries for the next pass.
    """

    row: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    unsettled: Sequence[tuple[int, int, bytes]]


# Arguments: a bucket's passages, the window settings, and whether its first and last anchors may span other buckets.
BucketComparator = Callable[[pa.RecordBatch, TokenWindows, bool], BucketMatches]


def remove_duplicate_spans(
    docs: DataFrame,
    window_size: int,
    word_level: bool,
    sort_keys: Sequence[Column | str],
    compare: BucketComparator,
    bucket_rows: int,
) -> DataFrame:
    """Add n_words or n_bytes, `removed` (maximal token ranges, end exclusive) and `kept` (remaining bytes) to `docs`.

    Passages are range-partitioned by `sort_keys`, which must keep equal anchors adjacent.
    """
    if window_size < 1:
        raise ValueError("a window has at least one token")
    tables = IntermediateTables(docs.sparkSession)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        row_key().alias("row_key"),
        text_bytes().alias("data"),
    )
    pieces = prepare_for_python_udf(texts).withColumn(
        "starts", F.array(F.lit(0).cast("bigint"))
    )
    passes = [
        TokenWindows(window_size, math.ceil(window_size * fraction), word_level)
        for fraction in ANCHOR_SHARES
    ]
    pieces = pieces.join(
        tables.keep(find_singleton_anchors(pieces, passes[0])).hint("shuffle_hash"),
        "row_key",
        "left",
    )
    results = []

    def run_pass(
        pieces: DataFrame, windows: TokenWindows, has_boundaries: bool
    ) -> DataFrame:
        """Run one comparison pass, append its output to `results` and return the unresolved pieces."""
        with IntermediateTables(docs.sparkSession) as pass_tables:
            passages, metrics = pass_tables.keep_and_measure(
                extract_passages(pieces, windows), rows=F.count("*")
            )
            num_buckets, max_rows = (
                max(parallelism, math.ceil(metrics["rows"] / bucket_rows)),
                None,
            )
            if not has_boundaries:
                partitioned_df = passages.repartition(
                    min(num_buckets, MAX_TASKS), "fingerprint"
                )
            elif num_buckets <= MAX_TASKS:
                partitioned_df = passages.repartitionByRange(num_buckets, *sort_keys)
            else:
                partitioned_df = passages.repartitionByRange(
                    MAX_TASKS, *sort_keys
                ).sortWithinPartitions(*sort_keys)
                max_rows = bucket_rows
            results.append(
                tables.keep(
                    _compare_buckets(
                        partitioned_df, max_rows, compare, windows, has_boundaries
                    )
                )
            )
        return (
            results[-1]
            .filter("data IS NOT NULL")
            .withColumn("lone", F.lit(None).cast("array<bigint>"))
        )

    for windows in passes:
        pieces = run_pass(pieces, windows, has_boundaries=True)
        if (
            pieces.groupBy("fingerprint")
            .count()
            .filter(F.col("count") > bucket_rows)
            .isEmpty()
        ):
            break
    run_pass(pieces, windows, has_boundaries=False)
    return _remove_spans(docs, union_all(results).filter("data IS NULL"), word_level)


def _iter_buckets(
    batches: Iterator[pa.RecordBatch], rows: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's passages in buckets of at most `rows` rows, or as a single bucket if `rows` is None."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while rows and sum(map(len, buffer)) > rows:
            combined = pa.concat_batches(buffer)
            yield combined[:rows]
            buffer = [combined[rows:]]
    if buffer:
        yield pa.concat_batches(buffer)


def _compare_buckets(
    df: DataFrame,
    max_rows: int | None,
    compare: BucketComparator,
    windows: TokenWindows,
    has_boundaries: bool,
) -> DataFrame:
    """Run `compare` on each bucket. Output rows with `data` are unresolved; rows with `tokens` are spans to remove."""
    schema = pa.schema(PIECE_FIELDS | {"tokens": pa.int64(), "fingerprint": pa.int64()})

    def build_batch(
        passages: pa.RecordBatch, rows, shifts, data, token_counts
    ) -> pa.RecordBatch:
        selected = passages.select(["doc_id", "row_key", "starts", "fingerprint"]).take(
            np.asarray(rows, np.int64)
        )
        doc_ids, row_keys, starts, fingerprints = selected.columns
        starts, offsets = flatten_lists(starts)
        starts = build_list_array(
            starts
            + np.asarray(shifts, np.int64)[lengths_to_parent_indices(np.diff(offsets))],
            offsets,
        )
        return pa.record_batch(
            [doc_ids, row_keys, starts, data, token_counts, fingerprints], schema=schema
        )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket in _iter_buckets(batches, max_rows):
            matches = compare(bucket, windows, has_boundaries)
            yield build_batch(
                bucket,
                matches.row,
                matches.begin,
                pa.nulls(len(matches.row), pa.binary()),
                matches.end - matches.begin,
            )
            if matches.unsettled:
                rows, shifts, data = zip(*matches.unsettled)
                yield build_batch(
                    bucket,
                    rows,
                    shifts,
                    pa.array(data, pa.binary()),
                    pa.nulls(len(rows), pa.int64()),
                )

    return df.mapInArrow(
        compare_partition, f"{PIECE_SCHEMA}, tokens bigint, fingerprint bigint"
    )


def _remove_spans(docs: DataFrame, spans: DataFrame, word_level: bool) -> DataFrame:
    count_col = "n_words" if word_level else "n_bytes"
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    result_type = pa.struct(
        {count_col: pa.int64(), "removed": pa.list_(span_type), "kept": pa.binary()}
    )

    def remove_from_text(data: bytes, sorted_spans: list[dict] | None) -> tuple:
        tokens = data.split() if word_level else data
        removed, kept, prev_end = [], [], 0
        for span in sorted_spans or ():
            if not removed or span["start"] > prev_end:
                kept.append(tokens[prev_end : span["start"]])
                removed.append(span)
            prev_end = removed[-1]["end"] = max(prev_end, span["end"])
        kept.append(tokens[prev_end:])
        return (
            len(tokens),
            removed,
            (
                b" ".join(b" ".join(run) for run in kept if run)
                if word_level
                else b"".join(kept)
            ),
        )

    @F.arrow_udf(
        f"{count_col} bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    )
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            list(map(remove_from_text, texts.to_pylist(), span_lists.to_pylist())),
            result_type,
        )

    join_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), "row_key"
    ).alias("owner")
    spans = spans.select(
        join_key, F.explode("starts").alias("start"), "tokens"
    ).repartition("owner")
    span = F.struct("start", (F.col("start") + F.col("tokens")).alias("end"))
    spans = spans.groupBy("owner").agg(F.sort_array(F.collect_set(span)).alias("spans"))
    docs = docs.drop(*result_type.names)
    df = docs.select(F.struct("*").alias("doc"), "doc_id", row_key().alias("row_key"))
    df = df.select("doc", join_key).join(spans.hint("shuffle_hash"), "owner", "left")
    data = F.coalesce("doc.text", F.lit("")).cast("binary")
    return df.select("doc", remove_spans_udf(data, "spans").alias("result")).select(
        "doc.*", "result.*"
    )
