"""Helpers for generating synthetic test documents."""

import random

import pyarrow.parquet as pq

from loadwright.sources.small import create_local_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ñé öß".split()


def words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed, num_words):
    return " ".join(words(seed, num_words))


def replace_random_words(text, seed, num_edits):
    """Return the text with up to `num_edits` words replaced by random tokens."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def create_corpus_df(spark, rows, extra_columns=()):
    """Create a DataFrame from (doc_id, text) pairs, adding a string column for each name in `extra_columns`."""
    schema = ", ".join(
        ["doc_id bigint, text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return create_local_df(spark, [(*row, *extra_columns) for row in rows], schema)


def read_stored_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
