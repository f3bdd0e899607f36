"""Tests for suffix-array and FM-index deduplication against brute-force sliding-window implementations."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.llm import queries
from loadwright.llm.arrays import lengths_to_offsets
from loadwright.llm.repeats import buckets
from loadwright.llm.repeats.fm_index import FmIndex, WaveletTree
from loadwright.llm.repeats.substrings import remove_seen_words
from loadwright.llm.repeats.suffixes import multikey_quicksort, remove_repeated_bytes
from tests.llm.corpora import (
    create_corpus_df,
    replace_random_words,
    generate_text,
    read_stored_texts,
)

CONFLICTING_COLUMNS = "row_key data kept removed spans doc owner result n_tokens n_bytes n_words a.b".split()


def remove_repeated_windows(tokens, window_size, is_repeat):
    """Return the token count, the maximal spans covered by repeated windows, and the remaining tokens."""
    removal_mask = np.zeros(len(tokens) + 2, int)
    for start in range(len(tokens) - window_size + 1):
        if is_repeat(tokens[start : start + window_size]):
            removal_mask[start + 1 : start + window_size + 1] = 1
    boundaries = np.flatnonzero(np.diff(removal_mask)).tolist()
    return (
        len(tokens),
        tuple(zip(boundaries[::2], boundaries[1::2])),
        [
            t
            for t, is_removed in zip(tokens, removal_mask[1:].tolist())
            if not is_removed
        ],
    )


def brute_force_dedup_bytes(rows, window_size):
    docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(data[start : start + window_size])
        for _, data in docs
        for start in range(len(data) - window_size + 1)
    )
    results = [
        (
            doc_id,
            *remove_repeated_windows(
                data, window_size, lambda window: window_counts[hash(window)] > 1
            ),
        )
        for doc_id, data in docs
    ]
    return [(*result, bytes(remaining_bytes)) for *result, remaining_bytes in results]


def brute_force_dedup_words(rows, window_size):
    docs = [(doc_id, tuple((text or "").encode().split())) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(doc for doc in docs if doc[0] is not None):
        for start in range(len(words) - window_size + 1):
            first_doc_ids.setdefault(words[start : start + window_size], doc_id)
    results = [
        (
            i,
            *remove_repeated_windows(
                words,
                window_size,
                lambda window: i is not None and first_doc_ids[window] < i,
            ),
        )
        for i, words in docs
    ]
    return [
        (*result, b" ".join(remaining_words).decode())
        for *result, remaining_words in results
    ]


def outcome(deduplicated_df, size_column):
    return Counter(
        (row.doc_id, row[size_column], tuple(map(tuple, row.removed)), row.kept)
        for row in deduplicated_df.collect()
    )


def generate_edge_case_rows():
    """Return rows with a passage shared by a third of them, exact and near duplicates, single-word runs, and edge-case texts and IDs."""
    passage = generate_text("passage", 40)
    original = generate_text("original", 120)
    rng = random.Random(1)
    texts = [
        f"{generate_text(n, n % 17)} {passage} {generate_text(-n, n % 13)}"
        for n in range(1, 70)
    ]
    texts += [original] * 20 + [
        replace_random_words(original, n, n % 5) for n in range(30)
    ]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(40)] + [
        generate_text(n, 50) for n in range(100, 130)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "la " * 3000,
        "la\n" * 40,
        "\0" * 90,
        "\0" * 35 + "é",
        " ! ".join([generate_text(7, 30)] * 2),
    ]
    texts += [
        f"{generate_text('long', 30_000)} {passage}",
        "x" * 70 + f" {passage} {passage}",
    ]
    rng.shuffle(texts)
    duplicate_text = generate_text("repeated", 30)
    return [
        *enumerate(texts, -5),
        (900, duplicate_text),
        (900, duplicate_text),
        (900, original),
        (None, passage),
        (None, None),
    ]


@pytest.fixture(
    params=[20, 10**6], ids=["many buckets to a task", "one bucket to a task"]
)
def bucket_rows(request, spark, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_TASKS", spark.sparkContext.defaultParallelism)
    return request.param


def test_remove_repeated_bytes_matches_brute_force_across_bucket_sizes(
    spark, bucket_rows
):
    rows = generate_edge_case_rows()
    deduplicated_df = remove_repeated_bytes(
        create_corpus_df(spark, rows, CONFLICTING_COLUMNS), 32, bucket_rows
    )
    assert outcome(deduplicated_df, "n_bytes") == Counter(
        brute_force_dedup_bytes(rows, 32)
    )
    assert sorted(deduplicated_df.columns) == sorted(
        ["doc_id", "text", *CONFLICTING_COLUMNS]
    )


def test_remove_seen_words_matches_brute_force_across_shard_sizes(spark, bucket_rows):
    rows = generate_edge_case_rows()
    deduplicated_df = remove_seen_words(
        create_corpus_df(spark, rows, CONFLICTING_COLUMNS), 12, bucket_rows
    )
    assert outcome(deduplicated_df, "n_words") == Counter(
        brute_force_dedup_words(rows, 12)
    )
    assert sorted(deduplicated_df.columns) == sorted(
        ["doc_id", "text", *CONFLICTING_COLUMNS]
    )


def test_repeat_must_reach_min_length_within_one_document(spark):
    text = generate_text(1, 200).encode("ascii", "ignore").decode()
    rows = [
        (1, f"<{text[:199]}>"),
        (2, f"[{text[:199]}]"),
        (3, f"<{text[300:500]}>"),
        (4, f"[{text[300:500]}]"),
    ]
    rows += [(5, text[600:700]), (6, text[700:800]), (7, text[600:800])]
    removed_spans = {
        row.doc_id: row.removed
        for row in remove_repeated_bytes(create_corpus_df(spark, rows)).collect()
        if row.removed
    }
    assert removed_spans == {3: [(1, 201)], 4: [(1, 201)]}


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_seen_words])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(create_corpus_df(spark, [])).isEmpty()


def test_repeated_bytes_query_matches_brute_force_on_sample(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force_dedup_bytes(
            read_stored_texts(sample_dir), 200
        )
    ]
    assert sorted(queries.repeated_bytes(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_seen_words_query_matches_brute_force_on_sample(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            sum(end - start for start, end in spans),
            hashlib.sha256(remaining_text.encode()).hexdigest(),
        )
        for doc_id, size, spans, remaining_text in brute_force_dedup_words(
            read_stored_texts(sample_dir), 50
        )
    ]
    assert sorted(queries.seen_words(spark, sample_dir).collect()) == sorted(expected)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2**64 - 1]), min_size=4, max_size=4),
        min_size=1,
        max_size=60,
    )
)
def test_multikey_quicksort_matches_builtin_sort(rows):
    assert [
        rows[index] for index in multikey_quicksort(np.array(rows, np.uint64))
    ] == sorted(rows)


def test_wavelet_tree_ranks_symbols_using_less_memory_than_fixed_width_codes():
    samples = np.random.default_rng(0).zipf(1.6, 200_000) % 1000
    dense_ids = np.unique(samples, return_inverse=True)[1]
    symbols = np.argsort(np.argsort(-np.bincount(dense_ids)))[dense_ids]
    tree = WaveletTree(symbols)
    positions = np.arange(len(symbols))
    assert (
        tree.sorted_places(symbols, positions)
        == np.argsort(np.argsort(symbols, kind="stable"))
    ).all()
    assert tree.nbytes * 8 < 9 * len(symbols)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=17), st.integers(0, 3)),
        min_size=1,
        max_size=8,
    )
)
def test_matching_statistics_return_longest_match_lengths_in_earlier_documents(
    passages,
):
    texts, doc_ids = zip(*passages)
    tokens = np.unique(list("".join(texts)), return_inverse=True)[1]
    offsets = lengths_to_offsets(list(map(len, texts)))
    expected = [
        sum(
            any(
                text[start:end] in other_text
                for other_text, other_id in passages
                if other_id < doc_id
            )
            for end in range(start + 1, len(text) + 1)
        )
        for text, doc_id in passages
        for start in range(len(text))
    ]
    index = FmIndex(tokens, offsets, np.array(doc_ids))
    assert (
        index.matching_statistics(tokens, offsets, np.array(doc_ids)).tolist()
        == expected
    )
