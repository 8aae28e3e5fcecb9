"""Entry points that run the models on a snapshot folder. Fitted models and metrics go to the shared work folder."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.models import (
    cheating,
    engines,
    outcomes,
    paths,
    play_styles,
    similar_games,
)
from matchlake.scratch import work_folder
from matchlake.sources.snapshot import Snapshot


def predict_match_win(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each participant's win probability for matches at or after the training cutoff."""
    return outcomes.predict_match_win(
        Snapshot(spark, folder).documents, work_folder(spark, "match-win")
    )


def predict_attack_hit(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the hit probability of each attack at or after the training cutoff."""
    return outcomes.predict_attack_hit(
        Snapshot(spark, folder).events, work_folder(spark, "attack-hit")
    )


def predict_account_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each account's churn probability for the week starting at the training cutoff."""
    return outcomes.predict_account_churn(
        Snapshot(spark, folder).documents, work_folder(spark, "account-churn")
    )


def cluster_play_styles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each human account's features and play style cluster."""
    return play_styles.cluster_play_styles(
        Snapshot(spark, folder).documents, work_folder(spark, "play-styles")
    )


def forecast_next_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted and actual next position for each position at or after the training cutoff."""
    return paths.forecast_next_position(
        Snapshot(spark, folder).events, work_folder(spark, "next-position")
    )


def predict_game_engine(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the engine of each game outside the training set."""
    return engines.predict_game_engine(
        Snapshot(spark, folder).games, work_folder(spark, "game-engine")
    )


def recommend_similar_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most similar games for each game."""
    return similar_games.recommend_similar_games(Snapshot(spark, folder).games)


def detect_cheating_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all accounts by descending anomaly score."""
    return cheating.detect_cheating_accounts(Snapshot(spark, folder).events)
