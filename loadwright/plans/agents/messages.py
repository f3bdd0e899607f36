"""Parsing, validation and deduplication of landed agent messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.times import to_date
from loadwright.operators.latest import get_latest_records
from loadwright.sources.tables import Table

# These columns identify a message across redeliveries. They break timestamp ties in the order listed.
KAFKA_POSITION_COLUMNS = ["kafka_offset", "k_partition", "kafka_topic"]
RECENCY_ORDER = ["k_timestamp", *KAFKA_POSITION_COLUMNS]

# Strict match for yyyy-MM-dd HH:mm:ss.SSS.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\z"


def parse_message_time() -> Column:
    """Parse k_timestamp, returning null unless it is a valid timestamp in the expected format."""
    raw_timestamp = F.col("k_timestamp")
    return F.when(
        raw_timestamp.rlike(TIME_PATTERN), raw_timestamp.try_cast("timestamp_ntz")
    )


def parse_valid_messages(landed: DataFrame) -> DataFrame:
    """Filter to rows with an agent id and a valid timestamp, cast k_timestamp and add its date as date_start."""
    valid_rows = landed.filter(
        F.col("id").isNotNull() & parse_message_time().isNotNull()
    )
    valid_rows = valid_rows.withColumn(
        "k_timestamp", F.col("k_timestamp").try_cast("timestamp_ntz")
    )
    return valid_rows.withColumn("date_start", to_date("k_timestamp"))


def get_latest_messages(messages: DataFrame, *keys: str) -> DataFrame:
    """Return the latest message per key, deduplicating redeliveries."""
    return get_latest_records(messages, keys, RECENCY_ORDER)


def quarantine_invalid_messages(
    table: Table, landed: DataFrame, seen_before: bool = True
) -> None:
    """Write rows with invalid timestamps to the side table 'quarantine', skipping existing rows if `seen_before`."""
    table.set_aside(
        "quarantine", landed.filter(parse_message_time().isNull()), seen_before
    )
