"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index with early abandoning."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts
from loadwright.llm.batches import flatten_lists
from loadwright.llm.frames import (
    IntermediateTables,
    prepare_for_python_udf,
    sample_by_hash,
)
from loadwright.llm.similarity.dimension_scan import (
    ColumnBlocks,
    TopKScan,
    normalize_vectors,
)
from loadwright.operators.joins import lookup_join
from loadwright.sources.small import create_local_df

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
KMEANS_ITERATIONS = 8
SAMPLE_PER_LIST = 16
# Maximum number of queries and candidate rows compared in one batch.
QUERIES_AT_ONCE, ROWS_AT_ONCE = 512, 256


@dataclass(frozen=True)
class SearchSettings:
    """Tuning parameters for the nearest neighbour search.

    Centroids are fitted on at most `sample_rows` vectors. The number of lists probed per query is tuned to reach
    the target `recall` on `sample_queries` queries, measured against a brute-force search over all rows.

    `confidence` is the margin of the early-abandoning test that runs after every `block_width` dimensions.
    Each task holds about `task_values` candidate vector components and as many query vector components.
    """

    recall: float = 0.97
    sample_rows: int = 20_000
    sample_queries: int = 200
    block_width: int = 16
    confidence: float = 2.1
    task_values: int = 2**20


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate top `k` vectors by inner product for each query. Both inputs are (vec_id, embedding).

    Returns query_id, rank (1-based), vec_id and score, which is exact in double precision. Ties go to the smaller
    vec_id, and a query never matches its own id. Every row is indexed, and lists too large for one task are split.

    Rows with a null id are dropped, as are vectors that are null, zero or have a null or non-finite component.
    Shorter vectors are zero-padded. Candidates are not deduplicated; queries with the same id share one
    result. Other columns are ignored, and the result is empty if there are no queries or no candidates.
    """
    spark = vectors.sparkSession
    intermediates = IntermediateTables(vectors.sparkSession)
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    (vector_count, dim), (query_count, query_dim) = (
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (vectors, queries)
    )
    if not vector_count or not query_count:
        return create_local_df(spark, [], RESULT_SCHEMA)
    dim, rng = max(dim, query_dim), np.random.default_rng(0)
    vector_sample = sample_by_hash(
        vectors, "vec_id", vector_count, settings.sample_rows
    ).toArrow()
    centroids = _fit_centroids(
        _to_matrix(vector_sample["embedding"], dim), math.isqrt(vector_count), rng
    )

    @F.arrow_udf("int")
    def assign_list(embeddings: pa.Array) -> pa.Array:
        list_ids = [
            (normalize_vectors(chunk)[0] @ centroids.T).argmax(axis=1)
            for chunk in _chunk_rows(_to_matrix(embeddings, dim))
        ]
        return pa.array(np.concatenate(list_ids), pa.int32())

    index = intermediates.keep(
        prepare_for_python_udf(vectors).withColumn("list", assign_list("embedding"))
    )
    size_by_list = dict(index.groupBy("list").count().collect())
    sizes = np.array(
        [size_by_list.get(list_id, 0) for list_id in range(len(centroids))]
    )
    query_sample = sample_by_hash(
        queries, "vec_id", query_count, settings.sample_queries
    ).toArrow()
    rows_per_task = max(1, settings.task_values // dim)
    segment_rows = min(
        rows_per_task, math.ceil(vector_count / spark.sparkContext.defaultParallelism)
    )
    layout = _InvertedListLayout(
        centroids,
        sizes,
        _estimate_nprobe(index, query_sample, centroids, k, settings.recall),
        k,
        segment_rows,
    )
    rotation = np.linalg.qr(rng.standard_normal((dim, dim)))[0]
    matches = _scan_segments(index, queries, layout, rotation, rows_per_task, settings)
    return _rank_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return valid_df.select(F.col("vec_id").cast("bigint"), "embedding")


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    values, offsets = flatten_lists(embeddings)
    matrix = np.zeros((len(embeddings), dim))
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix


def _chunk_rows(
    rows: np.ndarray, chunk_size: int = QUERIES_AT_ONCE
) -> list[np.ndarray]:
    return np.split(rows, range(chunk_size, len(rows), chunk_size))


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


def _fit_centroids(
    sample: np.ndarray, max_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids with spherical k-means."""
    unit_vectors = normalize_vectors(sample)[0]
    centroids = rng.permutation(unit_vectors)[
        : max(1, min(max_centroids, len(unit_vectors) // SAMPLE_PER_LIST))
    ]
    for _ in range(KMEANS_ITERATIONS):
        # Start from a tiny multiple of the previous centroids so that an empty cluster keeps its centroid.
        sums = centroids * 1e-9
        for chunk in _chunk_rows(unit_vectors):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        centroids = normalize_vectors(sums)[0]
    return centroids


def _estimate_nprobe(
    index: DataFrame,
    query_sample: pa.Table,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate how many of the nearest lists must be probed to reach the target `recall` on the sampled queries."""
    query_ids = query_sample["vec_id"].to_numpy()
    queries = _to_matrix(query_sample["embedding"], centroids.shape[1])

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = queries @ _to_matrix(batch["embedding"], queries.shape[1]).T
            top_idx = np.argpartition(-scores, min(k, len(batch) - 1), axis=1)[
                :, : k + 1
            ]
            query, pos = np.nonzero(
                batch["vec_id"].to_numpy()[top_idx] != query_ids[:, None]
            )
            matches = batch.select(["vec_id", "list"]).take(top_idx[query, pos])
            yield matches.append_column("query_id", query).append_column(
                "score", scores[query, top_idx[query, pos]]
            )

    ground_truth = _rank_top_k(
        index.mapInArrow(
            search_brute_force, "vec_id bigint, list int, query_id bigint, score double"
        ),
        k,
    )
    list_ranks = np.argsort(np.argsort(-queries @ centroids.T, axis=1), axis=1)
    min_probes = [
        list_ranks[query, list_id] + 1
        for query, list_id in ground_truth.select("query_id", "list").collect()
    ]
    return int(np.quantile(min_probes or [1], recall, method="higher"))


@dataclass(frozen=True)
class _InvertedListLayout:
    """Inverted lists laid out contiguously and split into segments of `segment_rows` rows, one per task."""

    centroids: np.ndarray
    sizes: np.ndarray
    probes: int
    k: int
    segment_rows: int

    def probed_by(self, queries: np.ndarray) -> np.ndarray:
        """Return a query-by-list mask of the nearest `probes` lists, plus any needed to reach `k` other candidates."""
        order = np.argsort(
            -normalize_vectors(queries)[0] @ self.centroids.T, axis=1, kind="stable"
        )
        preceding_rows = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
        mask = np.zeros(order.shape, bool)
        np.put_along_axis(
            mask,
            order,
            (np.arange(order.shape[1]) < self.probes) | (preceding_rows <= self.k),
            axis=1,
        )
        return mask & (self.sizes > 0)

    def segment_of_row(self) -> Column:
        start, size = (
            F.lit(values.tolist())[F.col("list")]
            for values in (lengths_to_offsets(self.sizes), self.sizes)
        )
        return F.floor(
            (start + F.pmod(F.xxhash64("vec_id", "embedding"), size))
            / self.segment_rows
        )

    def segments_for(self, probe_mask: np.ndarray) -> np.ndarray:
        offsets = lengths_to_offsets(self.sizes)
        first = offsets[:-1][probe_mask] // self.segment_rows
        last = (offsets[1:][probe_mask] - 1) // self.segment_rows
        segments = concat_ranges(first, last - first + 1)
        return segments[find_run_starts(segments)]


def _scan_segments(
    index: DataFrame,
    queries: DataFrame,
    layout: _InvertedListLayout,
    rotation: np.ndarray,
    rows_per_task: int,
    settings: SearchSettings,
) -> DataFrame:
    """Return the top-k matches in each segment for every query that probes it.

    A segment's queries are split into blocks of about `rows_per_task`, and the segment is replicated once per block.
    Index replication therefore scales with query load, and segments that no query probes are not shuffled.
    """

    @F.arrow_udf("array<bigint>")
    def get_probed_segments(embeddings: pa.Array) -> pa.Array:
        chunks = _chunk_rows(_to_matrix(embeddings, len(rotation)))
        segments = [
            layout.segments_for(probe_mask)
            for chunk in chunks
            for probe_mask in layout.probed_by(chunk)
        ]
        return pa.array(segments, pa.list_(pa.int64()))

    def to_column_blocks(table: pa.Table) -> ColumnBlocks:
        vectors = _to_matrix(table["embedding"], len(rotation))
        return ColumnBlocks(
            table["vec_id"].to_numpy(), vectors, rotation, settings.block_width
        )

    def scan_segment(segment: pa.Table, query_table: pa.Table) -> pa.Table:
        candidates = to_column_blocks(segment)
        query_blocks = to_column_blocks(query_table)
        list_ids = segment["list"].to_numpy()
        scan = TopKScan(query_blocks, candidates, layout.k, settings.confidence)
        for query_idx in _chunk_rows(np.arange(len(query_table))):
            probe_mask = layout.probed_by(query_blocks.vectors[query_idx])
            for list_id in np.unique(list_ids):
                for candidate_idx in _chunk_rows(
                    np.flatnonzero(list_ids == list_id), ROWS_AT_ONCE
                ):
                    scan.visit(query_idx[probe_mask[:, list_id]], candidate_idx)
        is_match = scan.rows >= 0
        columns = (
            query_blocks.ids[np.nonzero(is_match)[0]],
            candidates.ids[scan.rows[is_match]],
            scan.scores[is_match],
        )
        return pa.table(list(columns), ["query_id", "vec_id", "score"])

    intermediates = IntermediateTables(index.sparkSession)
    routed_queries = intermediates.keep(
        queries.withColumn("segments", get_probed_segments("embedding"))
    )
    routed_queries = routed_queries.select(
        "vec_id", "embedding", F.explode("segments").alias("segment")
    )
    block_counts = routed_queries.groupBy("segment").agg(
        F.ceil(F.count("*") / rows_per_task).alias("blocks")
    )
    block_counts, stats = intermediates.keep_and_measure(
        block_counts, blocks=F.sum("blocks")
    )
    segments = index.withColumn("segment", layout.segment_of_row()).join(
        block_counts, "segment"
    )
    segments = segments.withColumn(
        "block", F.expr("explode(sequence(0L, blocks - 1))")
    ).drop("blocks")
    routed_queries = lookup_join(routed_queries, block_counts, ["segment"])
    routed_queries = routed_queries.withColumn(
        "block", F.expr("pmod(xxhash64(vec_id), blocks)")
    ).drop("blocks")
    keys = ["segment", "block"]
    left, right = (
        df.repartition(2 * stats["blocks"], *keys).groupBy(*keys)
        for df in (segments, routed_queries)
    )
    return left.cogroup(right).applyInArrow(
        scan_segment, "query_id bigint, vec_id bigint, score double"
    )
