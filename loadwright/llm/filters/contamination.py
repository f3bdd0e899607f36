"""Benchmark decontamination: detect training documents that contain a benchmark item.

Each document is split into passages, which are used as queries against a BM25 index of the items. Candidates are
verified by the n-gram overlap of their question and answer with the passage, or by a single long n-gram match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.llm.arrays import (
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from loadwright.llm.batches import (
    flatten_lists,
    build_list_array,
    iter_text_chunk_slices,
)
from loadwright.llm.filters.block_max import BlockMaxIndex
from loadwright.llm.frames import (
    IntermediateTables,
    prepare_for_python_udf,
    sanitize_text,
)
from loadwright.llm.words import Words
from loadwright.operators.joins import lookup_join

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
# Fixed-point scale: an item's score for a query that contains all of its terms.
SCORE_SCALE = 2**30
LEAKS_SCHEMA = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"
LEAK_FIELDS = {"item_id": pa.int64()} | dict.fromkeys(
    ["score", "question_overlap", "answer_overlap"], pa.float64()
)
IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Non-ASCII word separators, and scripts written without spaces, which are tokenized as one word per character.
SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a passage leaks a benchmark item.

    The overlap of a part (question or answer) is the fraction of its words covered by n-grams of size `gram_words`
    that also occur in the passage. An item leaks if both parts reach `min_overlap`, if one part does so with at
    least `min_words` matched words, or if any `min_words` consecutive words of the item match. Each item's
    retrieval threshold is a lower bound on the score of such a passage.
    """

    gram_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 12


def split_items(items: DataFrame, question_fraction: float = 0.5) -> DataFrame:
    """Convert `text`-only items to completion tasks: the leading words are the question and the rest the answer."""
    words = F.split(F.regexp_replace(sanitize_text(), r"^\s+", ""), r"\s+")
    question_length = F.ceil(F.size(words) * question_fraction).cast("int")
    question = F.slice(words, 1, question_length)
    answer = F.slice(words, question_length + 1, F.size(words))
    parts = {
        "question": F.array_join(question, " "),
        "answer": F.array_join(answer, " "),
    }
    return items.withColumns(parts).select("item_id", *parts)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_words: int = 10**6,
) -> DataFrame:
    """Add a `leaks` column with the id, score, question overlap and answer overlap of each leaked item.

    `items` has the columns (item_id, question, answer). Words are lowercased alphanumeric sequences or single
    Chinese and Japanese characters. Passages overlap by more than the longest item, so no match is missed at a
    passage boundary. The index is shipped to the tasks to avoid shuffling the corpus. Each index holds about
    `index_words` words; larger benchmarks take one pass per index, with term statistics computed over all items.

    Null texts, questions and answers are treated as empty. An empty part has a null overlap and is not required to
    match, and an empty item never leaks. Duplicate items are each reported, and documents are checked independently.
    If there are no items, no leaks are reported. An empty corpus returns an empty result.
    """
    scratch = IntermediateTables(docs.sparkSession)
    items, stats = scratch.keep_and_measure(
        _tokenize_items(items),
        items=F.count("*"),
        words=F.sum(F.size("words")),
        longest=F.max(F.size("words")),
    )
    docs = prepare_for_python_udf(docs).withColumn(
        "leaks", F.array().cast(LEAKS_SCHEMA)
    )
    if not stats["items"]:
        return docs
    indexed_items = scratch.keep(
        items.join(
            _impacts(items, stats["items"], stats["words"] / stats["items"]), "number"
        )
    )
    num_shards = math.ceil(stats["words"] / index_words)
    for shard_id in range(num_shards):
        shard = indexed_items.where(
            F.pmod(F.xxhash64("number"), num_shards) == shard_id
        ).toArrow()
        if shard.num_rows:
            finder = _LeakFinder(shard.sort_by("number"), rule, stats["longest"])
            docs = scratch.keep(docs) if shard_id else docs
            docs = docs.withColumn(
                "leaks", F.concat("leaks", finder.as_udf()(sanitize_text()))
            )
    return docs.withColumn("leaks", F.sort_array("leaks"))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents in which `find_leaks` detects a leak, preserving all input columns."""
    annotated_docs = find_leaks(
        docs.select(F.struct("*").alias("doc"), "text"), items, rule
    )
    return annotated_docs.where("size(leaks) = 0").select("doc.*")


def _words(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), SEPARATOR, " ")
    return Words.of(
        pc.replace_substring_regex(normalized, UNSPACED, r" \0 "), IS_WORD_BYTE.take
    )


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Return a surrogate key, the word hashes and the question's word count for each non-empty item."""

    @F.arrow_udf("array<bigint>")
    def hash_words(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        return build_list_array(words.hashes.view(np.int64), words.bounds)

    parts = [
        hash_words(sanitize_text(part)).alias(part) for part in ("question", "answer")
    ]
    hashed = items.select(
        F.col("item_id").cast("bigint"),
        F.monotonically_increasing_id().alias("number"),
        *parts,
    )
    hashed = hashed.selectExpr(
        "item_id",
        "number",
        "concat(question, answer) AS words",
        "size(question) AS asked",
    )
    return hashed.where("size(words) > 0")


def _impacts(items: DataFrame, item_count: int, mean_length: float) -> DataFrame:
    """Compute each item's BM25 term weights, normalised to sum to SCORE_SCALE."""
    words = items.select(
        "number", F.size("words").alias("length"), F.explode("words").alias("term")
    )
    term_counts = words.groupBy("number", "length", "term").agg(
        F.count("*").alias("uses")
    )
    doc_freq, term_freq = F.count("*"), F.col("uses")
    idf = term_counts.groupBy("term").agg(
        F.log1p((item_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    weight = (
        F.col("idf")
        * term_freq
        * (K1 + 1)
        / (term_freq + K1 * (1 - B + B * F.col("length") / mean_length))
    )
    impact = F.ceil(
        SCORE_SCALE * weight / F.sum(weight).over(Window.partitionBy("number"))
    )
    postings = lookup_join(term_counts, idf, ["term"]).select(
        "number", "term", impact.alias("impact")
    )
    return postings.groupBy("number").agg(
        F.collect_list(F.struct("term", "impact")).alias("postings")
    )


class _LeakFinder:
    def __init__(self, items: pa.Table, rule: LeakRule, max_item_length: int):
        postings = items["postings"].combine_chunks()
        terms, impacts = (column.to_numpy() for column in postings.flatten().flatten())
        term_counts = postings.value_lengths().to_numpy()
        item_indices = lengths_to_parent_indices(term_counts)
        order = np.lexsort([terms, item_indices])
        self._terms = terms[order]
        self._impacts = impacts[order]
        self._term_offsets = lengths_to_offsets(term_counts)
        self._words, self._offsets = flatten_lists(items["words"])
        self._ids = items["item_id"].to_pylist()
        self._asked = items["asked"].to_numpy()
        self._rule = rule
        # Passages overlap by 1.5x the longest item to allow for words inserted into a leaked copy.
        self._overlap = max(32, 3 * max_item_length // 2)
        # Scale impacts by each item's minimum score so that a single threshold applies to all items.
        min_scores = np.array(
            [self._least_score(item_idx) for item_idx in range(items.num_rows)]
        )
        self._index = BlockMaxIndex(
            terms,
            item_indices,
            np.minimum(
                SCORE_SCALE, -(-impacts * SCORE_SCALE // min_scores[item_indices])
            ),
        )
        self._grams = self._verifiable_grams()

    def as_udf(self):
        @F.arrow_udf(LEAKS_SCHEMA)
        def detect_leaks(texts: pa.Array) -> pa.Array:
            leaks_per_doc = [
                leaks
                for chunk in iter_text_chunk_slices(texts)
                for leaks in self._leaks(texts[chunk])
            ]
            return pa.array(leaks_per_doc, pa.list_(pa.struct(LEAK_FIELDS)))

        return detect_leaks

    def _words_and_parts(self, item_idx: int) -> tuple[np.ndarray, list[np.ndarray]]:
        words = self._words[self._offsets[item_idx] : self._offsets[item_idx + 1]]
        return words, [words[: self._asked[item_idx]], words[self._asked[item_idx] :]]

    def _postings(self, item_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the item's terms in ascending order, along with their impacts."""
        item_slice = slice(
            self._term_offsets[item_idx], self._term_offsets[item_idx + 1]
        )
        return self._terms[item_slice], self._impacts[item_slice]

    def _least_score(self, item_idx: int) -> int:
        """Return a lower bound on the score of the matched words in any passage that `_verify` accepts."""
        (words, parts), (terms, impacts), min_words = (
            self._words_and_parts(item_idx),
            self._postings(item_idx),
            self._rule.min_words,
        )
        term_indices = np.searchsorted(terms, words)
        # Split each term's impact across its occurrences so that no subset of words sums to more than its true score.
        word_impacts = (impacts // np.bincount(term_indices))[term_indices]
        prefix_sums = lengths_to_offsets(word_impacts)
        min_sums = [
            lengths_to_offsets(np.sort(part))
            for part in np.split(word_impacts, [self._asked[item_idx]])
        ]
        min_matches = [math.ceil(self._rule.min_overlap * len(part)) for part in parts]
        combined_bound = sum(sums[count] for sums, count in zip(min_sums, min_matches))
        part_bounds = [
            sums[max(count, min_words)]
            for sums, count in zip(min_sums, min_matches)
            if min_words < len(sums)
        ]
        return max(
            1,
            min(
                [
                    combined_bound,
                    *part_bounds,
                    *(prefix_sums[min_words:] - prefix_sums[:-min_words]),
                ]
            ),
        )

    def _verifiable_grams(self) -> dict[int, pd.Index]:
        """Return the hashes of all n-grams that can contribute to a verified match, keyed by n-gram size."""
        ngrams = {}
        for words, parts in map(self._words_and_parts, range(len(self._ids))):
            for part, length in [
                (words, self._rule.min_words),
                *((part, len(part)) for part in parts),
            ]:
                if size := min(self._rule.gram_words, length):
                    ngrams.setdefault(size, []).append(hash_ngrams(part, size))
        return {
            size: pd.Index(np.unique(np.concatenate(hashes)))
            for size, hashes in ngrams.items()
        }

    def _in_shared_run(self, words: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by an n-gram of any item. Only these can count towards a leak."""
        is_matched = np.zeros(len(words), bool)
        for size, ngrams in self._grams.items():
            starts = np.flatnonzero(ngrams.get_indexer(hash_ngrams(words, size)) >= 0)
            is_matched[starts[:, None] + np.arange(size)] = True
        return is_matched

    def _leaks(self, texts: pa.Array) -> Iterator[list[tuple]]:
        words, stride = _words(texts), 2 * self._overlap
        hashes = words.hashes.view(np.int64)
        passage_counts = np.maximum(
            1, -((self._overlap - np.diff(words.bounds)) // stride)
        )
        rows = lengths_to_parent_indices(passage_counts)
        starts = words.bounds[rows] + stride * (
            np.arange(len(rows)) - lengths_to_offsets(passage_counts)[rows]
        )
        lengths = np.minimum(stride + self._overlap, words.bounds[rows + 1] - starts)
        terms = np.full(len(hashes), -1)
        is_matched = self._in_shared_run(hashes)
        terms[is_matched] = self._index.term_numbers(hashes[is_matched])
        candidates = self._index.search(
            lengths_to_parent_indices(lengths),
            terms[concat_ranges(starts, lengths)],
            SCORE_SCALE,
        )

        best_leaks = [{} for _ in range(len(texts))]
        for passage_idx, item_idx, _ in candidates.T.tolist():
            passage_words = hashes[
                starts[passage_idx] : starts[passage_idx] + lengths[passage_idx]
            ]
            if verified := self._verify(item_idx, passage_words):
                matched_count, *overlaps = verified
                leak = (
                    matched_count,
                    self._ids[item_idx],
                    self._score(item_idx, passage_words),
                    *overlaps,
                )
                best_leaks[rows[passage_idx]][item_idx] = max(
                    leak, best_leaks[rows[passage_idx]].get(item_idx, leak)
                )
        return ([leak[1:] for leak in leaks.values()] for leaks in best_leaks)

    def _score(self, item_idx: int, passage: np.ndarray) -> float:
        """Return the BM25 score of the full passage as a fraction of the item's maximum score."""
        terms, impacts = self._postings(item_idx)
        return round(
            min(1.0, int(impacts[np.isin(terms, passage)].sum()) / SCORE_SCALE), 4
        )

    def _verify(self, item_idx: int, passage: np.ndarray) -> tuple | None:
        """Return (matched word count, question overlap, answer overlap) if the passage leaks the item, else None."""
        (words, parts), min_words = (
            self._words_and_parts(item_idx),
            self._rule.min_words,
        )
        parts = [(self._covered(part, passage), len(part)) for part in parts]
        passing_counts = [
            matched
            for matched, size in parts
            if matched >= self._rule.min_overlap * size
        ]
        meets_overlap_rule = (
            len(passing_counts) == 2 or sum(passing_counts) >= min_words
        )
        if (
            meets_overlap_rule
            or np.isin(
                hash_ngrams(words, min_words), hash_ngrams(passage, min_words)
            ).any()
        ):
            return sum(matched for matched, _ in parts), *(
                matched / size if size else None for matched, size in parts
            )
        return None

    def _covered(self, part: np.ndarray, passage: np.ndarray) -> int:
        if not (size := min(self._rule.gram_words, len(part))):
            return 0
        is_matched = np.isin(hash_ngrams(part, size), hash_ngrams(passage, size))
        return int(np.count_nonzero(np.convolve(is_matched, np.ones(size))))
