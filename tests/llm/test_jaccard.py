"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.llm import queries
from loadwright.llm.arrays import lengths_to_offsets
from loadwright.llm.similarity import jaccard
from loadwright.llm.similarity.divide_skip import InvertedIndex
from loadwright.llm.similarity.jaccard import jaccard_join, drop_near_duplicates
from tests.llm.corpora import (
    create_corpus_df,
    replace_random_words,
    generate_text,
    read_stored_texts,
    words,
)

CONFLICTING_COLUMNS = [
    "row_key",
    "node",
    "digest",
    "component_id",
    "n_shingles",
    "doc",
    "copy",
]


def brute_force_components(rows, shingle_size, threshold):
    """Return (doc_id, n_shingles, component_id, n_links) for each row by comparing all pairs."""
    tokens = [tuple((text or "").encode().lower().split()) for _, text in rows]
    shingles = [
        {
            hash(t[start : start + shingle_size])
            for start in range(max(1, len(t) - shingle_size + 1))
            if t
        }
        for t in tokens
    ]
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(
        [i for i in range(len(rows)) if shingles[i] and rows[i][0] is not None], 2
    ):
        overlap = len(shingles[a] & shingles[b])
        if overlap and Fraction(
            overlap, len(shingles[a]) + len(shingles[b]) - overlap
        ) >= Fraction(threshold):
            link_counts.update([a, b])
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    return [
        (
            doc_id,
            len(shingles[i]),
            min(rows[m][0] for m in components[i]),
            link_counts[i],
        )
        for i, (doc_id, _) in enumerate(rows)
    ]


def generate_edge_case_rows():
    """Generate two large clusters bridged by one text, a long chain, boilerplate, duplicates and edge-case texts and IDs."""
    original = generate_text("original", 150)
    chain = words("chain", 400)
    boilerplate = generate_text("boilerplate", 100)
    bridge = replace_random_words(original, "half way", 3)
    texts = [replace_random_words(original, n, n % 4) for n in range(90)] + [
        bridge,
        original.upper(),
    ]
    texts += [
        replace_random_words(replace_random_words(bridge, "all the way", 3), -n, 1)
        for n in range(30)
    ] + [replace_random_words(bridge, "all the way", 3)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{boilerplate} {generate_text(n, n)}" for n in range(1, 40)] + [
        generate_text(n, 60) for n in range(500, 520)
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\ttwo ",
        "one two one",
        "É",
        "é",
        "la " * 5000,
        "la " * 6,
    ]
    texts += [
        generate_text("long", 20_000),
        replace_random_words(generate_text("long", 20_000), 1, 50),
    ]
    random.Random(1).shuffle(texts)
    return [
        *enumerate(texts, -3),
        (900, original),
        (900, original),
        (900, "other"),
        (None, original),
    ]


@pytest.mark.parametrize("block_sets", [12, 300])
def test_components_and_links_match_brute_force_for_any_block_size(spark, block_sets):
    rows = generate_edge_case_rows()
    result_df = jaccard_join(
        create_corpus_df(spark, rows, CONFLICTING_COLUMNS), block_sets=block_sets
    ).drop("row_key")
    assert Counter(map(tuple, result_df.collect())) == Counter(
        brute_force_components(rows, 5, "0.8")
    )


def test_skipping_connected_members_preserves_components(spark, as_if_large):
    rows = generate_edge_case_rows()
    result_df = jaccard_join(
        create_corpus_df(spark, rows), count_links=False, block_sets=4
    ).drop("row_key")
    assert Counter(map(tuple, result_df.collect())) == Counter(
        row[:3] for row in brute_force_components(rows, 5, "0.8")
    )


@pytest.fixture
def tiled(monkeypatch):
    """Record the size of each shingle set, once per tile it is assigned to."""
    search_tiles, sizes = jaccard._search_tiles, []

    def search_tiles_spy(blocks_df, sets_df, threshold):
        assignments_df = blocks_df.join(sets_df, "node").selectExpr(
            "n_shingles", "explode(partners)"
        )
        sizes.extend(row.n_shingles for row in assignments_df.collect())
        return search_tiles(blocks_df, sets_df, threshold)

    monkeypatch.setattr(jaccard, "_search_tiles", search_tiles_spy)
    return sizes


def test_tile_assignments_scale_linearly_for_dense_component(spark, as_if_large, tiled):
    original = generate_text("original", 150)
    texts = (
        [replace_random_words(original, n, 1) for n in range(400)]
        + [replace_random_words(original, -n, n) for n in (2, 3, 4)]
        + [original] * 3
    )
    rows = list(enumerate(texts))
    result_df = jaccard_join(create_corpus_df(spark, rows), block_sets=10).drop(
        "row_key"
    )
    assert sorted(result_df.collect()) == brute_force_components(rows, 5, "0.8")
    assert len(tiled) < 5 * len(rows)


def test_long_text_quoting_many_short_texts_is_pruned(spark, tiled):
    short_texts = [generate_text(seed, 100) for seed in range(60)]
    rows = list(enumerate([*short_texts, " ".join(short_texts)]))
    assert sorted(
        jaccard_join(create_corpus_df(spark, rows)).drop("row_key").collect()
    ) == brute_force_components(rows, 5, "0.8")
    assert all(size < 100 for size in tiled)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    rows = [
        (1, make_text("a", 23)),
        (2, make_text("a", 20)),
        (3, make_text("b", 23)),
        (4, make_text("b", 19)),
    ]
    result_df = jaccard_join(
        create_corpus_df(spark, rows), shingle_words=4, threshold=0.85
    )
    assert sorted(result_df.select("doc_id", "component_id").collect()) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (2, replace_random_words(text, 1, 1)),
        (2, replace_random_words(text, 1, 1)),
        (9, text),
        (7, None),
        (8, None),
        (None, text),
    ]
    docs_df = create_corpus_df(spark, rows, CONFLICTING_COLUMNS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, 7, 8, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_corpus_df(spark, [])).isEmpty()


def test_similar_documents_query_matches_brute_force(spark, sample_dir):
    result_df = queries.similar_documents(spark, sample_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id", "n_links")
    ]
    assert sorted(result_df.collect()) == sorted(
        brute_force_components(read_stored_texts(sample_dir), 4, "0.85")
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 14), min_size=1), st.integers(1, 8)),
        min_size=2,
        max_size=25,
    )
)
def test_divide_skip_finds_sets_meeting_minimum_overlap(cases):
    sets, min_overlaps = zip(*cases)
    index = InvertedIndex(
        np.array([e for elements in sets for e in elements]),
        lengths_to_offsets(list(map(len, sets))),
    )
    for query in range(len(sets)):
        expected = [
            candidate
            for candidate in range(query)
            if len(sets[candidate] & sets[query]) >= min_overlaps[candidate]
        ]
        assert index.search(query, np.array(min_overlaps[:query])).tolist() == expected
