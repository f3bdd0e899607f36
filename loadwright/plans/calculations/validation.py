"""Pre-load validation of exported JSON documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.amounts import total
from loadwright.plans.calculations.parsing import FIXED_COLUMNS, parse_documents

OK = "ok"


def validate_documents(documents: DataFrame, output_path: str) -> DataFrame:
    """Validate and split the documents in a single pass, and return the counts per outcome.

    Valid documents are written to `output_path`/verdict=usable with typed id, timestamps and inputs.
    The rest go to `output_path`/verdict=quarantine with their raw JSON and outcome. `output_path`
    must not exist yet. Distinct documents are counted by SHA-256 digest to avoid shuffling the raw JSON.
    """
    outcome = F.coalesce(
        "flaw", F.when(F.col("has_entries"), OK).otherwise("no_entries")
    )
    is_valid = F.col("outcome") == OK
    classified_df = parse_documents(documents).withColumn("outcome", outcome)
    classified_df = classified_df.select(
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in [*FIXED_COLUMNS, "inputs"]
        ),
        F.when(~is_valid, F.col("json_string")).alias("json_string"),
        F.unhex(F.sha2("json_string", 256)).alias("text_digest"),
        "outcome",
        F.when(is_valid, "usable").otherwise("quarantine").alias("verdict"),
    )
    classified_df.write.partitionBy("verdict").parquet(output_path)

    output_df = documents.sparkSession.read.schema(classified_df.schema).parquet(
        output_path
    )
    return output_df.groupBy("outcome").agg(
        F.count("*").alias("documents"),
        F.count_distinct("text_digest").alias("distinct_documents"),
        total(F.array_size("inputs.name")).alias("entries"),
    )
