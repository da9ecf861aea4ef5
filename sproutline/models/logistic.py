"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, lit, when, zeroifnull

from sproutline.scratch import materialize_with_metrics, drop_scratch_tables

_REG_PARAM = 0.001


def fit_predict_probability(
    examples: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    balanced: bool = False,
    penalty: float = _REG_PARAM,
) -> Column:
    """Fit a model on numeric features and a boolean label; return the predicted probability.

    Duplicate examples are aggregated into weighted rows to speed up each optimizer iteration. With
    a single class or no examples, the prediction is a constant: the Laplace-smoothed positive rate.
    With ``balanced``, both classes get the same total weight, and that constant is 0.5.
    """
    weighted, counts = materialize_with_metrics(
        examples.groupBy(*feature_columns, label_column).agg(
            count("*").alias("weight")
        ),
        "examples",
        total=zeroifnull(F.sum("weight")),
        positive=zeroifnull(F.sum(when(col(label_column), col("weight")))),
    )
    if counts["positive"] in (0, counts["total"]):
        return lit(
            0.5 if balanced else (counts["positive"] + 1) / (counts["total"] + 2)
        )

    features = [col(name).cast("double") for name in feature_columns]
    positive_weight = (
        (counts["total"] - counts["positive"]) / counts["positive"] if balanced else 1.0
    )
    training = weighted.select(
        array_to_vector(array(*features)).alias("features"),
        col(label_column).cast("double").alias("label"),
        (col("weight") * when(col(label_column), positive_weight).otherwise(1.0)).alias(
            "weight"
        ),
    )
    model = LogisticRegression(weightCol="weight", regParam=penalty).fit(training)
    drop_scratch_tables(weighted)
    terms = (
        feature * float(coef)
        for feature, coef in zip(features, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
