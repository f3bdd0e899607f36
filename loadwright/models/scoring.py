"""Binary classifier shared by the scoring models."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.amounts import total
from loadwright.sources.scratch import Scratch, new_scratch_path


def with_score(
    training_df: DataFrame, scoring_df: DataFrame, label_col: str, penalty: float
) -> DataFrame:
    """Fit a logistic regression on the `features` vector and add `score`, the probability that `label_col` is true.

    `penalty` is the L2 regularisation strength. It does not scale with the row count, so it only matters
    where data is scarce. If the training set is empty or has a single class, all rows get the same score.
    """
    model_path = new_scratch_path(scoring_df.sparkSession, "model")
    with Scratch(scoring_df.sparkSession) as scratch:
        # Collapse duplicates into weighted rows so that iteration cost scales with the number of distinct examples.
        examples, stats = scratch.keep_and_measure(
            training_df.groupBy(
                "features", F.col(label_col).cast("int").alias("label")
            ).count(),
            size=total("count"),
            positives=total(F.col("count") * F.col("label")),
        )
        row_count = stats["size"]
        positive_count = stats["positives"]
        if positive_count in (0, row_count):
            return scoring_df.withColumn(
                "score", F.lit((positive_count + 1) / (row_count + 2))
            )
        estimator = LogisticRegression(
            regParam=penalty / row_count, standardization=False, maxIter=50, tol=1e-5
        )
        estimator.setWeightCol("count").fit(examples).save(model_path)
    # Reload the model to drop its reference to the training session, which Spark cannot always serialise for a task.
    model = LogisticRegressionModel.load(model_path)
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(scoring_df).select(
        *scoring_df.columns, F.round(probability, 6).alias("score")
    )
