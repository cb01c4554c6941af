"""Shared model training utilities: fold assignment, feature assembly and logistic regression."""

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Midpoint of the rating scale, used to impute missing or out-of-range ratings.
NEUTRAL_STARS = 3.0

_UNLIMITED = 2**31 - 1


def assign_fold(key_col: str, folds: int) -> Column:
    """Assign a deterministic fold from 0 to `folds - 1` by hashing `key_col`."""
    return F.expr(f"int(pmod(xxhash64({key_col}), {folds}))")


def add_features(
    df: DataFrame, numeric_cols: Sequence[str], terms_col: str, buckets: int
) -> DataFrame:
    """Assemble `features` from `numeric_cols` and binary indicators for the `terms_col` array.

    Terms are hashed into `buckets` features, so no vocabulary is needed and model size is fixed.
    """
    hashing_tf = HashingTF(
        inputCol=terms_col, outputCol="hashed", numFeatures=buckets, binary=True
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "hashed"], outputCol="features"
    )
    assembled = assembler.transform(hashing_tf.transform(df)).drop(
        *numeric_cols, terms_col, "hashed"
    )
    # Clear the assembler's per-bucket metadata, which would be serialized with each task and file.
    return assembled.withMetadata("features", {})


def fit_logistic_regression(
    examples: DataFrame, label_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Fit an L2-regularized logistic regression of the boolean `label_col` on `features`.

    Skips null labels and trains until convergence. Returns a function that adds a `probability`
    column, which is 0.5 if there are no labelled examples.
    """
    labelled = examples.filter(f"{label_col} IS NOT NULL")
    if labelled.isEmpty():
        return lambda df: df.withColumn("probability", F.lit(0.5))
    estimator = LogisticRegression(
        regParam=0.03, maxIter=_UNLIMITED, tol=1e-6, family="binomial"
    )
    model = estimator.fit(
        labelled.selectExpr("features", f"double({label_col}) AS label")
    )

    # Avoid `model.transform`: in Spark 4.1 it serializes the training summary and its session to
    # the executors, which fails once the session has used an `Observation`.
    def add_probability(df: DataFrame) -> DataFrame:
        scaler = ElementwiseProduct(
            scalingVec=model.coefficients.toArray(),
            inputCol="features",
            outputCol="weighted",
        )
        weighted_values = F.unwrap_udt("weighted")["values"]
        log_odds = F.aggregate(
            weighted_values, F.lit(model.intercept), lambda acc, x: acc + x
        )
        scored = scaler.transform(df).withColumn(
            "probability", 1 / (1 + F.exp(-log_odds))
        )
        return scored.drop("weighted")

    return add_probability
