"""Represent documents as sets of hashed word shingles."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import hash_ngrams, sorted_distinct
from loadwright.llm.batches import iter_text_chunk_slices
from loadwright.llm.frames import IntermediateTables, prepare_for_python_udf, row_key
from loadwright.llm.words import Words
from loadwright.operators.joins import lookup_join

# The prefilter samples this multiple of the largest fraction of exclusive shingles that still allows a match.
PREFILTER_MARGIN = 1.5
TEXT_KEY = ["text_hash", "text_size"]


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than `shingle_size` words has one shingle, or none if it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    shingles = hash_ngrams(words.hashes, shingle_size).view(np.int64)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_size:
            yield sorted_distinct(shingles[start : end - shingle_size + 1])
        else:
            yield hash_ngrams(words.hashes[start:end], end - start).view(np.int64)


def build_prefiltered_sets(
    docs: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Return each row's doc_id, row_key, n_shingles, set `digest` and, if it may match another text, `shingles`.

    A text cannot match if more than 1 - threshold of its shingles occur in no other text. A subset of the hash
    range is enough to prove this, so most texts are pruned before the inverted index, with no false negatives.
    The digest is null for rows with a null id or no words.
    """
    text = F.coalesce("text", F.lit(""))
    key_columns = dict(zip(TEXT_KEY, [F.xxhash64(text), F.octet_length(text)]))
    texts = prepare_for_python_udf(
        docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))
    ).withColumns(key_columns)
    exclusive_counts = intermediates.keep(
        _count_exclusive_shingles(
            texts, shingle_size, min(1.0, PREFILTER_MARGIN * (1 - threshold))
        )
    )

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(iter_shingle_sets(batch["text"], shingle_size))
        set_sizes = np.array([len(shingles) for shingles in sets])
        is_valid = (set_sizes > 0) & np.asarray(batch["doc_id"].is_valid())
        max_overlap = set_sizes - batch["private"].to_numpy()
        is_candidate = is_valid & (
            max_overlap * threshold.denominator >= set_sizes * threshold.numerator
        )
        columns = {
            "n_shingles": set_sizes,
            "digest": pa.array(
                list(map(xxhash.xxh3_128_digest, sets)), pa.binary(), mask=~is_valid
            ),
            "shingles": pa.array(sets, pa.list_(pa.int64()), mask=~is_candidate),
        }
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "row_key": batch["row_key"], **columns}
        )

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            shingle_batch(batch[chunk])
            for batch in batches
            for chunk in iter_text_chunk_slices(batch["text"])
        )

    joined = lookup_join(texts, exclusive_counts.hint("shuffle_hash"), TEXT_KEY, "left")
    joined = joined.select(
        "doc_id",
        row_key().alias("row_key"),
        "text",
        F.zeroifnull("private").alias("private"),
    )
    schema = "doc_id bigint, row_key bigint, n_shingles bigint, digest binary, shingles array<bigint>"
    return intermediates.keep(joined.mapInArrow(shingle_partition, schema))


def _count_exclusive_shingles(
    texts: DataFrame, shingle_size: int, fraction: float
) -> DataFrame:
    """Count the shingles exclusive to each text and its exact duplicates in the lowest `fraction` of the hash range."""
    max_hash = min(int((2 * fraction - 1) * 2**63), 2**63 - 1)

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunk_slices(batch["text"]):
                sets = [
                    hashes[hashes <= max_hash]
                    for hashes in iter_shingle_sets(batch["text"][chunk], shingle_size)
                ]
                yield batch[chunk].select(TEXT_KEY).append_column(
                    "shingles", pa.array(sets, pa.list_(pa.int64()))
                )

    schema = "text_hash bigint, text_size int, shingles array<bigint>"
    sampled = texts.select(*TEXT_KEY, "text").mapInArrow(sample_shingles, schema)
    by_shingle = sampled.select(
        *TEXT_KEY, F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    key_ranges = by_shingle.agg(
        *(F.min(name).alias(name) for name in TEXT_KEY),
        F.max("text_hash").alias("last_hash")
    )
    return (
        key_ranges.filter("text_hash = last_hash")
        .groupBy(*TEXT_KEY)
        .agg(F.count("*").alias("private"))
    )
