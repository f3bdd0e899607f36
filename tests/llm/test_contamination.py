"""Test benchmark contamination detection. All benchmark items defined here are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from loadwright.llm import queries
from loadwright.llm.filters.block_max import BlockMaxIndex
from loadwright.llm.filters.contamination import (
    drop_contaminated,
    find_leaks,
    split_items,
)
from loadwright.sources.small import create_local_df
from tests.llm.corpora import (
    create_corpus_df,
    replace_random_words,
    generate_text,
    read_stored_texts,
    words,
)

BENCHMARK_ITEMS = [
    (
        item_id,
        generate_text(f"question {item_id}", 30),
        generate_text(f"answer {item_id}", 6),
    )
    for item_id in range(30)
]
EDGE_CASE_ITEMS = [
    (30, None, None),
    (31, "", "?"),
    (32, generate_text("no answer", 9), None),
    (None, generate_text("no id", 20), "yes"),
]


@pytest.fixture
def items(spark):
    return create_local_df(
        spark,
        [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[9], *EDGE_CASE_ITEMS],
        "item_id bigint, question string, answer string",
    )


@pytest.mark.parametrize("block_items", [1, 8, 1000])
@pytest.mark.parametrize("threshold", [1, 150, 400])
def test_block_max_wand_retrieves_all_above_the_threshold(block_items, threshold):
    rng = np.random.default_rng(threshold)
    term_probabilities = 1 / np.arange(1, 301) ** 0.7
    impacts = rng.integers(1, 100, (90, 300)) * (
        rng.random((90, 300)) < term_probabilities
    )
    query_matrix = rng.random((2000, 300)) < term_probabilities
    item_ids, item_terms = np.nonzero(impacts)
    index = BlockMaxIndex(
        item_terms * 7, item_ids, impacts[item_ids, item_terms], block_items
    )
    query_ids, query_terms = np.nonzero(query_matrix)
    matches = index.search(
        np.tile(query_ids, 2),
        index.term_numbers(np.tile(query_terms, 2) * 7),
        threshold,
    )
    scores = query_matrix @ impacts.T
    assert (
        sorted(matches.T.tolist())
        == [[q, i, scores[q, i]] for q, i in np.argwhere(scores >= threshold)]
        != []
    )


@pytest.mark.parametrize("index_words", [400, 10**6])
def test_detects_copied_items_and_ignores_shared_vocabulary(spark, items, index_words):
    def get_item_text(item_id):
        return " ".join(BENCHMARK_ITEMS[item_id][1:])

    expected_ids_by_text = {
        f"{generate_text(1, 50_000)} {get_item_text(1)}": [1],
        f"Q: {BENCHMARK_ITEMS[2][1].upper()}?\n\nA: ({BENCHMARK_ITEMS[2][2]}).": [2],
        f"{replace_random_words(BENCHMARK_ITEMS[3][1], 3, 2)} {BENCHMARK_ITEMS[3][2]} {generate_text(3, 300)} {get_item_text(4)} {get_item_text(4)}": [
            3,
            4,
        ],
        BENCHMARK_ITEMS[5][1]: [5],
        BENCHMARK_ITEMS[6][2]: [],
        " ".join(sorted(get_item_text(7).split())): [],
        " ".join(BENCHMARK_ITEMS[8][1].split()[:10]): [],
        get_item_text(9): [9, 9],
        f"{generate_text('no answer', 9)} {generate_text('no id', 20)} yes": [None, 32],
        "?": [],
        "": [],
        None: [],
    }
    docs_df = create_corpus_df(
        spark,
        [(None, text) for text in expected_ids_by_text],
        ["leaks", "number", "words"],
    )
    leaks_by_text = {
        row.text: row.leaks
        for row in find_leaks(docs_df, items, index_words=index_words).collect()
    }
    assert {
        text: [leak.item_id for leak in leaks] for text, leaks in leaks_by_text.items()
    } == expected_ids_by_text
    assert leaks_by_text[get_item_text(9)][0][1:] == (1, 1, 1)
    assert leaks_by_text[BENCHMARK_ITEMS[5][1]][0][2:] == (1, 0)


def test_detects_full_item_across_passage_boundaries(spark, items):
    filler = words("filler", 400)
    item_text = " ".join(BENCHMARK_ITEMS[0][1:])
    docs_df = create_corpus_df(
        spark,
        [
            (offset, " ".join([*filler[:offset], item_text, *filler[offset:]]))
            for offset in range(401)
        ],
    )
    assert [row.leaks for row in find_leaks(docs_df, items).collect()] == [
        [(0, 1, 1, 1)]
    ] * 401


def test_detects_long_excerpt_at_any_item_offset(spark):
    item_words = words("excerpted", 59)
    items_df = split_items(
        create_local_df(
            spark, [(1, " ".join(item_words))], "item_id bigint, text string"
        )
    )
    excerpts = [
        (size, " ".join(item_words[offset : offset + size]))
        for size in (11, 12, 34)
        for offset in range(60 - size)
    ]
    docs_df = create_corpus_df(
        spark,
        [(size, f"{'before ' * 250}{excerpt} after") for size, excerpt in excerpts],
    )
    assert {
        (row.doc_id, len(row.leaks)) for row in find_leaks(docs_df, items_df).collect()
    } == {(11, 0), (12, 1), (34, 1)}


def test_detects_overlap_of_common_words(spark):
    common_words = words("common", 12)
    rows = [
        (n, " ".join([*common_words, *(f"q{n}x{i}" for i in range(8))]), f"a{n} b{n}")
        for n in range(30)
    ]
    items_df = create_local_df(
        spark, rows, "item_id bigint, question string, answer string"
    )
    leaks = (
        find_leaks(
            create_corpus_df(
                spark, [(1, " ".join([*common_words[:6], "and", *common_words[6:]]))]
            ),
            items_df,
        )
        .first()
        .leaks
    )
    assert [(leak.item_id, leak.question_overlap) for leak in leaks] == [
        (n, 0.6) for n in range(30)
    ]
    assert all(leak.score < 0.05 for leak in leaks)


def test_detects_leaks_with_unicode_punctuation_and_cjk_text(spark):
    ideographs = "".join(map(chr, range(0x4E00, 0x4E64)))
    rows = [BENCHMARK_ITEMS[0], (1, ideographs[20:50], ideographs[50:55])]
    items_df = create_local_df(
        spark, rows, "item_id bigint, question string, answer string"
    )
    item_words = " ".join(BENCHMARK_ITEMS[0][1:]).split()
    expected_ids_by_text = {
        "\N{NO-BREAK SPACE}".join(item_words): [0],
        "\N{EM DASH}".join(f"«{word}»" for word in item_words): [0],
        ideographs: [1],
        ideographs[::-1]: [],
    }
    results = find_leaks(
        create_corpus_df(spark, enumerate(expected_ids_by_text)), items_df
    ).collect()
    assert {
        row.text: [leak.item_id for leak in row.leaks] for row in results
    } == expected_ids_by_text


def test_drop_contaminated_preserves_columns_and_duplicates_and_handles_empty_input(
    spark, items
):
    docs_df = create_corpus_df(
        spark,
        [(1, BENCHMARK_ITEMS[0][1]), (2, "clean"), (2, "clean")],
        ["leaks", "doc"],
    )
    assert (
        drop_contaminated(docs_df, items).collect()
        == [(2, "clean", "leaks", "doc")] * 2
    )
    assert drop_contaminated(docs_df, items.limit(0)).count() == 3
    assert drop_contaminated(docs_df.limit(0), items).isEmpty()


def test_benchmark_leaks_query_flags_verbatim_copies(spark, large_dir):
    benchmark_texts = pq.read_table(f"{large_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    verbatim_ids = {
        doc_id
        for doc_id, text in read_stored_texts(large_dir)
        if any(item in text for item in benchmark_texts)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, large_dir)
        .filter("contaminated")
        .collect()
    }
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids - verbatim_ids) <= 0.05 * len(verbatim_ids)
