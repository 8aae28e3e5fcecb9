"""Cluster accounts into play styles by their combat, walking and driving statistics."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.models.training import build_feature_vector
from matchlake.operators.documents import extract_human_appearances
from matchlake.scratch import materialize_and_measure
from matchlake.session import cached

_STYLE_FEATURES = {
    "mean_kills": "kills",
    "mean_damage": "damage_dealt",
    "mean_walk": "walk_distance",
    "mean_ride": "ride_distance",
}
_ACCOUNTS_PER_TASK = 500_000


def account_features(documents: DataFrame) -> DataFrame:
    """Compute each human account's mean statistics per appearance."""
    means = (
        F.zeroifnull(F.avg(statistic)).alias(name)
        for name, statistic in _STYLE_FEATURES.items()
    )
    return extract_human_appearances(documents).groupBy("account_id").agg(*means)


def cluster_play_styles(
    documents: DataFrame, folder: str, n_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Fit k-means on standardised account features, save the pipeline model, and assign each account a style."""
    features, counts = materialize_and_measure(
        account_features(documents), accounts=F.count("*")
    )
    if not counts["accounts"]:
        return features.withColumn("style", F.lit(0))
    # Even with a seed, k-means initialisation depends on partitioning and row order, so make both deterministic.
    repartitioned = features.repartition(
        math.ceil(counts["accounts"] / _ACCOUNTS_PER_TASK), "account_id"
    )
    stages = [
        StandardScaler(inputCol="habits", outputCol="features", withMean=True),
        KMeans(k=n_clusters, seed=seed, maxIter=100, predictionCol="style"),
    ]
    with cached(
        _with_feature_vector(repartitioned.sortWithinPartitions("account_id"))
    ) as training:
        Pipeline(stages=stages).fit(training).save(f"{folder}/model")
    return assign_play_styles(features, folder)


def assign_play_styles(features: DataFrame, folder: str) -> DataFrame:
    """Load the saved model and add each account's nearest cluster as `style`."""
    return (
        PipelineModel.load(f"{folder}/model")
        .transform(_with_feature_vector(features))
        .select(*features.columns, "style")
    )


def _with_feature_vector(features: DataFrame) -> DataFrame:
    return features.withColumn("habits", build_feature_vector(*_STYLE_FEATURES))
