"""Engine prediction for games with no listed engine."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.models.terms import extract_game_terms
from matchlake.models.training import fit_and_reload, report
from matchlake.operators.games import current_games
from matchlake.scratch import materialize_and_measure


def predict_game_engine(
    records: DataFrame, folder: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict a game's engine from its name, summary and platforms using naive Bayes.

    Returns predictions for unlabelled games and for the holdout set, on which accuracy is reported.
    """
    labelled = current_games(records).select(
        "id",
        F.get(F.array_compact("game_engines.id"), 0).alias("engine_id"),
        extract_game_terms(F.concat_ws(" ", "name", "summary"), "platforms").alias(
            "terms"
        ),
    )
    hashed = (
        HashingTF(inputCol="terms", outputCol="features", numFeatures=2**14)
        .transform(labelled)
        .drop("terms")
    )
    is_training = F.col("engine_id").isNotNull() & (F.col("id") % hold_out_every != 0)
    games, counts = materialize_and_measure(hashed, training=F.count_if(is_training))
    inference_games = games.filter(~is_training)
    engine = F.lit(None)
    if counts["training"]:
        stages = [
            StringIndexer(inputCol="engine_id", outputCol="label"),
            NaiveBayes(smoothing=0.03),
        ]
        indexer, classifier = fit_and_reload(
            Pipeline(stages=stages), games.filter(is_training), folder
        ).stages
        inference_games = classifier.transform(inference_games)
        engine = F.lit(indexer.labels)[F.col("prediction").cast("int")]
    scored, metrics = materialize_and_measure(
        inference_games.select(
            "id", "engine_id", engine.cast("bigint").alias("predicted_engine_id")
        ),
        accuracy=F.avg(
            (F.col("engine_id") == F.col("predicted_engine_id")).cast("double")
        ),
    )
    report(records.sparkSession, folder, training_rows=counts["training"], **metrics)
    return scored
