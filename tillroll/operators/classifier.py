"""Train, persist and apply Spark ML logistic regression models over named columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.sources.versions import VersionedFolder

Model = LogisticRegressionModel

# Precision of the Gaussian prior on each weight (L2 regularization); shrinks rare values toward the average.
_SHRINKAGE = 4.0


def train_classifier(
    examples: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    weights: int = 2**15,
) -> Model:
    """Train a classifier for a boolean label. String and boolean features are categorical; numbers are used as is.

    Features are hashed into a fixed number of `weights`, so model size is independent of the data,
    and null or unseen values are tolerated. One featureless example per class is added as a
    prior, so the model can be fitted even if the training data is empty or has only one class.
    """
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        col("id").cast("double").alias("_label")
    )
    labelled = examples.select(
        *feature_cols, col(label_col).cast("double").alias("_label")
    )
    training = labelled.where(col("_label").isNotNull()).unionByName(
        prior, allowMissingColumns=True
    )
    estimator = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        probabilityCol="_probability",
        rawPredictionCol="",
        predictionCol="",
        family="binomial",
        regParam=_SHRINKAGE / training.count(),
        standardization=False,
        maxIter=20,
        tol=1e-3,
    )
    return estimator.fit(_hash_features(training, feature_cols, weights))


def with_probability(
    model: Model, df: DataFrame, feature_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the predicted probability of the positive class as `output_col`."""
    scored = model.transform(_hash_features(df, feature_cols, model.numFeatures))
    return scored.select(
        *df.columns, vector_to_array(col("_probability"))[1].alias(output_col)
    )


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save the model as the latest version under `path`."""
    VersionedFolder(spark, path).commit(model.save)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the latest model version under `path`."""
    versions = VersionedFolder(spark, path)
    return Model.load(versions.path_of(versions.newest()))


def _hash_features(
    df: DataFrame, feature_cols: Sequence[str], weights: int
) -> DataFrame:
    return FeatureHasher(
        inputCols=list(feature_cols), outputCol="_features", numFeatures=weights
    ).transform(df)
