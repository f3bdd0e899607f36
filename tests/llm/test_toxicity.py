"""Tests for toxicity scoring accuracy on held-out data. The insults in the small corpus are made-up words."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from loadwright.llm import queries
from loadwright.llm.filters.logistic import SparseMatrix, fit_logistic, sigmoid
from loadwright.llm.filters.toxicity import (
    count_ngrams,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from loadwright.sources.datasets import load
from loadwright.sources.small import create_local_df
from tests.llm.corpora import create_corpus_df, replace_random_words, generate_text

INSULTS = ["grubwart", "snivlock", "blorth"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_example_text(seed):
    insult = INSULTS[seed % 3] if seed % 5 == 0 else ""
    return f"{generate_text(seed, 20 + seed % 70)} {insult} {generate_text(-seed, 10)}"


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_corpus_df(
        spark,
        [*((n, make_example_text(n)) for n in range(600)), (600, None), (None, "x")],
        ["toxic", "score"],
    )
    edge_case_labels = [(600, 0), (None, 1), (1, None), (5, 0), (9999, 1)]
    labels_df = create_local_df(
        spark,
        [*((n, int(n % 5 == 0)) for n in range(600)), *edge_case_labels],
        LABELS_SCHEMA,
    )
    return train_toxicity(docs_df, labels_df, max_examples=500)


def test_classifies_unseen_texts_correctly(spark, model):
    scored_rows = score_toxicity(
        create_corpus_df(spark, [(n, make_example_text(n)) for n in range(1000, 1300)]),
        model,
    ).collect()
    assert {row.doc_id for row in scored_rows if row.score >= 0.7} == set(
        range(1000, 1300, 5)
    )


def train_on_examples(spark, examples):
    """Train a toxicity model on (text, toxic) pairs."""
    texts, labels = zip(*examples)
    return train_toxicity(
        create_corpus_df(spark, enumerate(texts)),
        create_local_df(spark, list(enumerate(labels)), LABELS_SCHEMA),
    )


def test_training_is_robust_to_near_duplicates(spark):
    # Synthetic near duplicates of one toxic text make up a third of the training set.
    clean_text = generate_text("flood", 300)
    near_duplicates = [
        (f"{replace_random_words(clean_text, n, 2)} grubwart", 1) for n in range(300)
    ]
    model = train_on_examples(
        spark,
        [
            *((make_example_text(n), int(n % 5 == 0)) for n in range(600)),
            *near_duplicates,
        ],
    )
    scored_rows = score_toxicity(
        create_corpus_df(spark, [(n, make_example_text(n)) for n in range(1000, 1300)]),
        model,
    ).collect()
    assert {row.doc_id for row in scored_rows if row.score >= 0.7} == set(
        range(1000, 1300, 5)
    )
    assert (
        score_toxicity(create_corpus_df(spark, [(1, clean_text)]), model).first().score
        < 0.7
    )


def test_feature_selection_keeps_all_discriminative_ngrams(spark):
    letters = np.random.default_rng(0).choice(list("cjqxyz"), (40, 20, 12))
    toxic_phrases = [" ".join(map("".join, insults)) for insults in letters]
    toxic_examples = [
        (f"{generate_text(n, 10)} {toxic_phrases[n % 40]}", 1) for n in range(800)
    ]
    clean_texts = [generate_text(f"clean {n}", 60) for n in range(800)]
    model = train_on_examples(
        spark, [*toxic_examples, *((text, 0) for text in clean_texts)]
    )
    # Exclude n-grams whose hashes collide with those in the clean texts, as they may not be discriminative.
    ngrams = set(count_ngrams(pa.array(toxic_phrases))[1].tolist()) - set(
        count_ngrams(pa.array(clean_texts))[1].tolist()
    )
    assert len(ngrams) > 10_000 and ngrams <= set(model.features.grams.tolist())


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "é"),
        (4, "You SNIVLOCKS!"),
        (5, f"{'la ' * 200_000}grubwart"),
    ]
    docs_df = create_corpus_df(spark, rows, ["score", "doc"])
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())
    assert sorted(
        row.doc_id for row in docs_df.exceptAll(drop_toxic(docs_df, model)).collect()
    ) == [4, 5]
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


def test_training_without_examples_or_with_one_label(spark):
    docs_df = create_corpus_df(spark, [(1, "some text")])
    assert (
        score_toxicity(
            docs_df, train_toxicity(docs_df, create_local_df(spark, [], LABELS_SCHEMA))
        )
        .first()
        .score
        == 0.5
    )
    assert (
        score_toxicity(
            docs_df,
            train_toxicity(docs_df, create_local_df(spark, [(1, 0)], LABELS_SCHEMA)),
        )
        .first()
        .score
        < 0.5
    )


def test_ngrams_do_not_cross_word_or_row_boundaries():
    row_indices, ngrams, counts = count_ngrams(pa.array(["ab, AB", "", "ab"]))
    assert (row_indices.tolist(), counts.tolist()) == (
        [0, 0, 0, 2, 2, 2],
        [2, 2, 2, 1, 1, 1],
    )
    assert ngrams[:3].tolist() == ngrams[3:].tolist()


def test_fit_logistic_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 10)) * (rng.random((200, 10)) < 0.3)
    labels = rng.integers(0, 2, 200)
    weights = fit_logistic(
        SparseMatrix(*np.nonzero(features), features[features != 0], features.shape),
        labels,
        penalty=2,
    )
    assert features.T @ (
        sigmoid(features @ weights) - labels
    ) + 2 * weights == pytest.approx(0, abs=1e-6)


def test_toxicity_query_recall_and_precision_on_held_out_labels(spark, large_dir):
    rows = (
        queries.toxicity_scores(spark, large_dir)
        .join(load(spark, large_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    predictions, labels = np.array(
        [(row.predicted, row.toxic) for row in rows if row.held_out]
    ).T
    assert predictions[labels == 1].mean() >= 0.85
    assert labels[predictions == 1].mean() >= 0.95
