"""Shared training utilities: the time-based train/test split, model persistence and metrics reporting."""

import json
import logging
from datetime import UTC, datetime

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.numbers import finite_or_null_sql
from matchlake.scratch import materialize_and_measure
from matchlake.storage.folders import Folder

log = logging.getLogger(__name__)

# Models are trained on data before this timestamp and evaluated on the rest.
TRAINING_CUTOFF = datetime(2024, 1, 22, tzinfo=UTC)


def build_feature_vector(*expressions: str) -> Column:
    """Assemble SQL expressions into a feature vector, replacing null and non-finite values with 0."""
    values = ", ".join(
        f"coalesce({finite_or_null_sql(f'double({expression})')}, 0D)"
        for expression in expressions
    )
    return array_to_vector(F.expr(f"array({values})"))


def one_hot_encode(category: str, n_buckets: int) -> list[str]:
    """Return indicator expressions that hash an open-ended categorical into `n_buckets`. Null encodes as all zeros."""
    return [
        f"{category} IS NOT NULL AND pmod(xxhash64({category}), {n_buckets}) = {i}"
        for i in range(n_buckets)
    ]


def fit_and_reload(
    estimator: Estimator, training_data: DataFrame, folder: str
) -> Model:
    """Fit a model, save it to `folder/model` and reload it, so that scoring uses the same artifact as later jobs."""
    model = estimator.fit(training_data)
    model.save(f"{folder}/model")
    return type(model).load(f"{folder}/model")


def report(spark: SparkSession, folder: str, **metrics: float | None) -> None:
    """Log a model's figures and keep them beside it, in `metrics.json`."""
    log.info("Model in %s: %s", folder, metrics)
    Folder(spark, folder).create_text("metrics.json", json.dumps(metrics))


def predict_probability(
    examples: DataFrame,
    label_col: str,
    output_col: str,
    folder: str,
    penalty: float = 0.01,
) -> DataFrame:
    """Fit a logistic regression on the `features` of the `is_training` rows and score the remaining rows.

    Returns the scored rows with the probability in `output_col` and reports their AUC. If the training set does not
    contain both classes, no model is fitted and every row gets the smoothed positive rate of the training set.
    """
    examples, counts = materialize_and_measure(
        examples,
        training=F.expr("count_if(is_training)"),
        training_true=F.expr(f"count_if(is_training AND {label_col})"),
        scored=F.expr("count_if(NOT is_training)"),
        scored_true=F.expr(f"count_if(NOT is_training AND {label_col})"),
    )
    labelled = examples.withColumn("label", F.col(label_col).cast("double"))
    scored = labelled.filter("NOT is_training")
    if 0 < counts["training_true"] < counts["training"]:
        estimator = LogisticRegression(regParam=penalty, maxIter=50, tol=1e-4)
        model = fit_and_reload(estimator, labelled.filter("is_training"), folder)
        scored = model.transform(scored).withColumn(
            output_col, vector_to_array("probability")[1]
        )
    else:
        scored = scored.withColumn(
            output_col, F.lit((counts["training_true"] + 1) / (counts["training"] + 2))
        )
    auc = None
    if 0 < counts["scored_true"] < counts["scored"]:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol=output_col, numBins=0
        ).evaluate(scored)
    report(
        examples.sparkSession,
        folder,
        auc=auc,
        training_rows=counts["training"],
        scored_rows=counts["scored"],
    )
    return scored.select(*examples.drop("is_training", "features").columns, output_col)
