import zlib
from collections import Counter

import numpy as np
import pytest

from loadwright.llm import queries
from loadwright.llm.sharding import estimate_row_bytes, write_shuffled_shards
from tests.llm.corpora import create_corpus_df, generate_text, read_stored_texts


def collect_in_shard_order(sharded_df, num_shards):
    """Collect rows ordered by shard and slot, asserting that shards are balanced and slots are contiguous."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    shard_sizes = [
        sum(row.shard == shard for row in rows) for shard in range(num_shards)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 1
    assert [(row.shard, row.slot) for row in rows] == [
        (s, slot) for s in range(num_shards) for slot in range(shard_sizes[s])
    ]
    return rows


def test_shuffle_order_is_random_and_depends_only_on_seed(spark, tmp_path):
    docs_df = create_corpus_df(
        spark, [(doc_id, generate_text(doc_id, 5)) for doc_id in range(3000)]
    )

    def get_shuffled_ids(df, dir_name, seed):
        sharded_df = write_shuffled_shards(
            df, str(tmp_path / dir_name), 7, seed, bucket_bytes=20_000
        )
        return [row.doc_id for row in collect_in_shard_order(sharded_df, 7)]

    baseline = get_shuffled_ids(docs_df, "first", 1)
    same_seed = get_shuffled_ids(docs_df.repartition(3), "again", 1)
    other_seed = get_shuffled_ids(docs_df, "other", 2)
    assert baseline == same_seed and sorted(baseline) == list(range(3000))
    for a, b in [
        (baseline, range(3000)),
        (baseline[1:], baseline[:-1]),
        (np.argsort(baseline), np.argsort(other_seed)),
    ]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.06


def test_preserves_edge_case_and_duplicate_rows(spark, target):
    rows = [
        (1, None),
        (None, None),
        (2, ""),
        (3, "é" * 200_000),
        *[(4, "again")] * 600,
        *enumerate("x" * 900),
    ]
    docs_df = create_corpus_df(
        spark, rows, ["shard", "slot", "bucket", "doc", "position"]
    ).selectExpr("*", "map(1, 2) AS unordered")
    written_rows = collect_in_shard_order(
        write_shuffled_shards(docs_df, target, 5, bucket_bytes=20_000), 5
    )
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert all(
        (row.bucket, row.position, row.unordered) == ("bucket", "position", {1: 2})
        for row in written_rows
    )


def test_row_size_estimate_includes_all_columns(spark):
    docs_df = create_corpus_df(spark, [(1, "é"), (None, None)])
    wide_df = docs_df.selectExpr(
        "*",
        "repeat('x', 5000) AS `page.html`",
        "sequence(1, 1000) AS ids",
        "binary(null) AS image",
    )
    narrow_sizes, wide_sizes = (
        np.array(df.select(estimate_row_bytes(df)).collect()).ravel()
        for df in (docs_df, wide_df)
    )
    assert narrow_sizes[0] - narrow_sizes[1] == 2
    assert all(wide_sizes - narrow_sizes > 9000)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, target, count):
    sharded_df = write_shuffled_shards(
        create_corpus_df(spark, [(n, "x") for n in range(count)]), target, 24
    )
    assert len(collect_in_shard_order(sharded_df, 24)) == count


def test_shuffled_shards_query_on_sample(spark, sample_dir):
    rows = collect_in_shard_order(queries.shuffled_shards(spark, sample_dir), 24)
    expected = [
        (i, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for i, text in read_stored_texts(sample_dir)
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
