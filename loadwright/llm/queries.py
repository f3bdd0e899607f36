"""Queries that run each operator on a data directory with standard settings. Large outputs are reported as hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.filters.contamination import find_leaks, split_items
from loadwright.llm.filters.personal_data import find_personal_data
from loadwright.llm.filters.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity,
)
from loadwright.llm.filters.urls import apply_rules, classify_urls, train_url_model
from loadwright.llm.frames import text_bytes
from loadwright.llm.pieces import encode_and_decode, read_model
from loadwright.llm.repeats.substrings import remove_seen_words
from loadwright.llm.repeats.suffixes import remove_repeated_bytes
from loadwright.llm.sharding import write_shuffled_shards
from loadwright.llm.similarity.jaccard import jaccard_join
from loadwright.llm.similarity.neighbours import nearest_neighbours
from loadwright.sources.datasets import load
from loadwright.sources.scratch import new_scratch_path

COUNTED_PII_KINDS = ("email", "ip", "card", "phone")
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents").select("doc_id", "text")


def _count_removed_tokens() -> Column:
    return F.expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    ).alias("n_removed")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's email, IP address, card and phone spans, and list all PII spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(_load_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings, using every twentieth embedding as a query."""
    vectors = load(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, number of leaked items and the evidence for each."""
    leaks_df = find_leaks(
        _load_texts(spark, data_dir), split_items(load(spark, data_dir, "benchmark"))
    )
    summary_df = leaks_df.selectExpr(
        "doc_id", "size(leaks) AS n_leaks", "to_json(leaks) AS leaks"
    )
    return summary_df.selectExpr(
        "doc_id", "n_leaks > 0 AS contaminated", "n_leaks", "leaks"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (Jaccard threshold 0.85, four-word shingles)."""
    return jaccard_join(
        _load_texts(spark, data_dir), shingle_words=4, threshold=0.85
    ).drop("row_key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allow or block. URLs that match a rule are used to train a classifier for the rest."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    classified_df = classify_urls(
        pages, URL_RULES, train_url_model(apply_rules(pages, URL_RULES))
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of its token ids and decoded text."""
    return encode_and_decode(_load_texts(spark, data_dir), read_model()).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 200-byte substrings that occur more than once in the corpus."""
    deduped_df = remove_repeated_bytes(_load_texts(spark, data_dir), min_bytes=200)
    n_spans = F.size("removed").cast("bigint").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        _count_removed_tokens(),
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 24 shuffled shards with equal row counts and return a manifest of the written rows."""
    shards_df = write_shuffled_shards(
        load(spark, data_dir, "documents"), new_scratch_path(spark, "shards"), shards=24
    )
    return shards_df.select(
        "doc_id",
        (F.octet_length(text_bytes()).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = _load_texts(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored_df = score_toxicity(
        docs, train_toxicity(docs, load(spark, data_dir, "labels").filter(~is_held_out))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def seen_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word sequences that occur in an earlier document."""
    deduped_df = remove_seen_words(_load_texts(spark, data_dir), min_words=50)
    return deduped_df.select(
        "doc_id",
        "n_words",
        _count_removed_tokens(),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
