"""Toxicity scoring with a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012), using a logistic loss.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import (
    hash_ngrams,
    lengths_to_parent_indices,
    find_run_starts,
)
from loadwright.llm.batches import (
    flatten_code_points,
    build_list_array,
    map_chunks,
    iter_text_chunk_slices,
)
from loadwright.llm.filters.logistic import SparseMatrix, fit_logistic, sigmoid
from loadwright.llm.frames import (
    IntermediateTables,
    prepare_for_python_udf,
    sample_by_hash,
    sanitize_text,
)
from loadwright.llm.similarity.jaccard import jaccard_join

# Texts scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.7
NGRAM_SIZES = (3, 4, 5, 6)
HASH_BITS = 22
CHARS_PER_BATCH = 2**15
# Keep ASCII letters and digits, and map all other ASCII characters to a space.
SPACE = ord(" ")
ASCII_FOLDING = np.array(
    [code if chr(code).isalnum() else SPACE for code in range(128)], np.uint32
)
# G-test critical value at p = 0.001 for independence between an n-gram and the label.
MIN_EVIDENCE = 10.83
# Vectors are scaled to roughly this L2 norm. Smoothing keeps small vectors below it so weak signals are not amplified.
VECTOR_LENGTH, SHORT_SQUARED_LENGTH = 10.0, 50.0


def count_ngrams(
    texts: pa.Array, feature_indices: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, n-gram hashes and counts, sorted by row. N-grams stay within a word and its adjacent spaces.

    If `feature_indices` is given, hashes are mapped through it and n-grams with a negative index are dropped.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    (characters, offsets), keys = flatten_code_points(padded), [np.zeros(0, np.int64)]
    for start in range(0, len(characters), CHARS_PER_BATCH):
        codes = characters[start : start + CHARS_PER_BATCH + max(NGRAM_SIZES)]
        codes = np.where(
            codes < len(ASCII_FOLDING), ASCII_FOLDING.take(codes, mode="clip"), codes
        ).astype(np.uint64)
        rows = lengths_to_parent_indices(
            np.diff(offsets.clip(start, start + len(codes)))
        )
        space_counts = np.cumsum(codes == SPACE)
        for size in NGRAM_SIZES:
            ngrams = (hash_ngrams(codes, size) >> np.uint64(64 - HASH_BITS)).view(
                np.int64
            )
            ngrams = ngrams if feature_indices is None else feature_indices[ngrams]
            is_valid = (ngrams >= 0) & (
                space_counts[: len(ngrams)] == space_counts[size - 2 : -1]
            )
            valid_indices = np.flatnonzero(is_valid[:CHARS_PER_BATCH])
            keys.append(rows[valid_indices] << HASH_BITS | ngrams[valid_indices])
    keys = np.sort(np.concatenate(keys))
    run_starts = find_run_starts(keys)
    return *np.divmod(keys[run_starts], 2**HASH_BITS), np.diff(
        run_starts, append=len(keys)
    )


@dataclass(frozen=True)
class NgramFeatures:
    """Hashed n-grams selected as discriminative features, with their log-count ratios."""

    grams: np.ndarray
    ratios: np.ndarray

    def vectors(self, texts: pa.Array) -> pa.Array:
        """Return a sparse vector of (column, value) entries per text. The last column is a constant bias feature."""
        feature_indices = np.full(
            2**HASH_BITS, -1, np.min_scalar_type(-len(self.grams) - 1)
        )
        feature_indices[self.grams] = np.arange(len(self.grams))

        def vectorize_chunk(chunk: pa.Array) -> pa.Array:
            rows, columns, counts = count_ngrams(chunk, feature_indices)
            values = self.ratios[columns] * (1 + np.log(counts))
            values *= (
                VECTOR_LENGTH
                / np.sqrt(SHORT_SQUARED_LENGTH + np.bincount(rows, values**2))[rows]
            )
            offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
            entries = [
                np.insert(columns, offsets[1:], len(self.grams)),
                np.insert(values, offsets[1:], VECTOR_LENGTH),
            ]
            entries = pa.StructArray.from_arrays(entries, ["column", "value"])
            entries = entries.cast(
                pa.struct({"column": pa.int32(), "value": pa.float32()})
            )
            return build_list_array(entries, offsets + np.arange(len(offsets)))

        return map_chunks(vectorize_chunk, texts)

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> SparseMatrix:
        columns, values = (
            field.to_numpy() for field in pc.list_flatten(vectors).flatten()
        )
        rows = lengths_to_parent_indices(pc.list_value_length(vectors).to_numpy())
        return SparseMatrix(rows, columns, values, (len(vectors), len(self.grams) + 1))


@dataclass(frozen=True)
class ToxicityModel:
    features: NgramFeatures
    weights: np.ndarray


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, penalty: float = 1.0
) -> ToxicityModel:
    """Train a classifier on 0/1 labels (doc_id, toxic), using at most `max_examples` documents sampled by hash.

    Spark counts n-grams per label and selects those with a G statistic of at least MIN_EVIDENCE. Only the examples'
    vectors over those features are collected to fit the weights. Scores depend only on the text.

    Rows with a null label or id are ignored. Identical texts are deduplicated and labelled toxic if their labels
    conflict. Each near-duplicate cluster contributes one example per label. With no examples, every score is 0.5.
    """
    labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = F.broadcast(
        sample_by_hash(labels, "doc_id", labels.count(), max_examples)
    )
    examples = docs.select("doc_id", sanitize_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    with IntermediateTables(docs.sparkSession) as scratch:
        examples = prepare_for_python_udf(_deduplicate_examples(examples, scratch))
        features = _select_features(examples, scratch)

        @F.arrow_udf("array<struct<column: int, value: float>>")
        def vectorize(texts: pa.Array) -> pa.Array:
            return features.vectors(texts)

        sample = examples.select(
            F.xxhash64("text").alias("order"),
            "toxic",
            vectorize("text").alias("vector"),
        ).toArrow()
    sample = sample.sort_by("order")
    return ToxicityModel(
        features,
        fit_logistic(
            features.matrix(sample["vector"]), sample["toxic"].to_numpy(), penalty
        ),
    )


def _deduplicate_examples(
    examples: DataFrame, scratch: IntermediateTables
) -> DataFrame:
    """Keep one example per label and near-duplicate cluster, so that repeated text does not outweigh toxic terms."""
    texts = examples.groupBy("text").agg(F.max("toxic").cast("int").alias("toxic"))
    # Unrelated texts may share a doc_id, so identify clusters by text hash instead.
    texts = scratch.keep(texts.withColumn("doc_id", F.xxhash64("text")))
    clusters = jaccard_join(texts, count_links=False).join(
        texts.select("doc_id", "toxic"), "doc_id"
    )
    representatives = scratch.keep(
        clusters.groupBy("component_id", "toxic").agg(F.min("doc_id").alias("doc_id"))
    )
    return texts.join(
        F.broadcast(representatives.select("doc_id")), "doc_id", "left_semi"
    )


def _select_features(examples: DataFrame, scratch: IntermediateTables) -> NgramFeatures:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(2 * 2**HASH_BITS, np.int32)
        for batch in batches:
            for chunk in iter_text_chunk_slices(batch["text"]):
                rows, ngrams, _ = count_ngrams(batch["text"][chunk])
                np.add.at(
                    doc_freqs,
                    2 * ngrams + batch["toxic"][chunk].to_numpy()[rows],
                    np.int32(1),
                )
        ngrams = np.flatnonzero(doc_freqs[::2] | doc_freqs[1::2])
        yield pa.record_batch(
            {
                "gram": ngrams,
                "clean": doc_freqs[2 * ngrams],
                "toxic": doc_freqs[2 * ngrams + 1],
            }
        )

    sums = {label: F.sum(label) for label in ("clean", "toxic")}
    partial_counts = examples.mapInArrow(
        count_doc_frequencies, "gram bigint, clean int, toxic int"
    )
    counts, totals = scratch.keep_and_measure(
        partial_counts.groupBy("gram").agg(*sums.values()).toDF("gram", *sums), **sums
    )
    totals = {label: (count or 0) + 1 for label, count in totals.items()}
    priors = {label: count / sum(totals.values()) for label, count in totals.items()}
    # Smooth counts in proportion to each label's share of the total, so rare n-grams have a log-count ratio near 0.
    toxic_rate, clean_rate = (
        F.col(label) / priors[label] + 2 for label in ("toxic", "clean")
    )
    g_terms = (
        F.col(label) * F.log(F.col(label) / (F.expr("clean + toxic") * priors[label]))
        for label in priors
    )
    g_statistic = 2 * sum(map(F.zeroifnull, g_terms))
    selected = counts.filter(g_statistic >= MIN_EVIDENCE).orderBy(
        g_statistic.desc(), "gram"
    )
    return NgramFeatures(
        *(
            column.to_numpy()
            for column in selected.select(
                "gram", F.log(toxic_rate / clean_rate)
            ).toArrow()
        )
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that the text as a whole is toxic, without a shuffle.

    Null and empty texts score the same as a text with none of the selected n-grams. Empty input returns an empty result.
    """

    @F.arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        margins = model.features.matrix(model.features.vectors(texts)).times(
            model.weights
        )
        return pa.array(sigmoid(margins), pa.float64())

    return prepare_for_python_udf(docs).withColumn(
        "score", predict_proba(sanitize_text())
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep documents whose toxicity score is below `threshold`, preserving all input columns."""
    scored = score_toxicity(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.filter(F.col("score") < threshold).select("doc.*")
