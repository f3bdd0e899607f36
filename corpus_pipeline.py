"""Corpus preprocessing pipeline: filter toxic, near-duplicate and contaminated documents, redact PII, and tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the documents, labels and
benchmark tables. Every stage except the last preserves its input columns, regardless of their names. Null and empty
texts pass the filters and are encoded as a single EOS token. Duplicate rows are removed, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.filters.contamination import drop_contaminated, split_items
from loadwright.llm.filters.personal_data import mask_personal_data
from loadwright.llm.filters.toxicity import drop_toxic, train_toxicity
from loadwright.llm.frames import IntermediateTables
from loadwright.llm.pieces import encode_and_decode, read_model
from loadwright.llm.similarity.jaccard import drop_near_duplicates
from loadwright.sources.datasets import load


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in `sf_dir` and drop the documents it flags."""
    return drop_toxic(
        docs,
        train_toxicity(load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels")),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, split_items(load(spark, sf_dir, "benchmark")))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute `n_chars`."""
    return mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs, its token count, and whether the round trip is lossless."""
    encoded_df = encode_and_decode(docs.select("doc_id", "text"), read_model())
    return encoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS lossless",
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all STAGES on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = load(spark, sf_dir, "documents")
    intermediate_tables = IntermediateTables(spark)
    for _, stage in STAGES:
        docs = intermediate_tables.keep(stage(spark, docs, sf_dir))
    return docs
