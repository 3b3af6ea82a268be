"""Logistic regression over named numeric and categorical columns."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources.literals import create_single_column_df, create_literal_df

NUM_HASHED_FEATURES = 2**13
# Precision of the Gaussian (L2) prior on each coefficient. Limits overfitting to rare categories.
PRIOR_PRECISION = 4.0


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression on the boolean ``label_col``. String features are hashed, so
    unseen values and high cardinality are supported.
    """
    # Add one null-feature row per class so the fit is defined even if a class is missing.
    placeholder_rows = create_single_column_df(
        examples.sparkSession, (0.0, 1.0), "label double"
    )
    training = examples.select(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    ).unionByName(placeholder_rows, allowMissingColumns=True)
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        regParam=PRIOR_PRECISION / training.count(),
        standardization=False,
        maxIter=40,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(training)


def with_score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability of the positive class."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(examples).select(
        *examples.columns, probability.alias("score")
    )


def evaluate(scored: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the class counts and ``area_under_roc`` (null if a class is missing)."""
    is_positive = F.col(label_col)
    positives, negatives = scored.select(
        F.count_if(is_positive), F.count_if(~is_positive)
    ).first()
    auc = None
    if positives and negatives:
        labelled = scored.select("score", is_positive.cast("double").alias("label"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
    schema = "positives bigint, negatives bigint, area_under_roc double"
    return create_literal_df(scored.sparkSession, [(positives, negatives, auc)], schema)
