"""Predict lead qualification from the features available when a lead is opened."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.times import to_date
from loadwright.models.scoring import with_score
from loadwright.operators.joins import lookup_join
from loadwright.operators.skew import HotKeys
from loadwright.plans.leads.journeys import (
    deduplicate_persons,
    filter_timestamped_messages,
)
from loadwright.plans.leads.metrics import ATTRIBUTES
from loadwright.sources.scratch import Scratch

HASHED_FEATURES = 2**14


def get_labelled_leads(leads: DataFrame, persons: DataFrame) -> DataFrame:
    """Return one row per qualified or disqualified lead, with its opening date and person attributes."""
    messages = filter_timestamped_messages(leads)
    status = F.col("status")
    per_lead = messages.groupBy("lead_id").agg(
        to_date(F.min("kafka_created")).alias("opened_on"),
        F.min("person_id").alias("person_id"),
        F.max(
            F.when(status.isin("QUALIFIED", "UNQUALIFIED"), status == "QUALIFIED")
        ).alias("is_qualified"),
    )
    labelled_leads = per_lead.filter("is_qualified IS NOT NULL")
    hot_keys = HotKeys.of(messages, ["person_id"])
    return lookup_join(
        labelled_leads,
        deduplicate_persons(persons, ATTRIBUTES),
        ["person_id"],
        "left",
        hot_keys,
    )


def score_leads(leads: DataFrame, persons: DataFrame, cutoff: date) -> DataFrame:
    """Train on leads opened before `cutoff` and return scores and actual labels for those opened on or after it.

    Feature hashing avoids building a vocabulary and needs no special handling for unseen values.
    """
    labelled_leads = Scratch(leads.sparkSession).keep(
        get_labelled_leads(leads, persons)
    )
    inputs = [*ATTRIBUTES, "on_weekend"]
    hasher = FeatureHasher(
        inputCols=inputs,
        categoricalCols=inputs,
        numFeatures=HASHED_FEATURES,
        outputCol="features",
    )
    features_df = hasher.transform(
        labelled_leads.withColumn("on_weekend", F.weekday("opened_on") >= 5)
    )
    is_training = F.col("opened_on") < cutoff
    scored = with_score(
        features_df.filter(is_training),
        features_df.filter(~is_training),
        "is_qualified",
        penalty=4.0,
    )
    return scored.select("lead_id", "is_qualified", "score")
