"""Game catalogue transformations. A game may have duplicate or updated records, and updates may arrive late."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NESTED_COLUMNS = ("platforms", "game_engines")


def nested_to_json(games: DataFrame) -> DataFrame:
    """Replace any nested array columns present with JSON strings, for consumers that do not support nested types."""
    nested_columns = [name for name in NESTED_COLUMNS if name in games.columns]
    return games.withColumns(
        {f"{name}_json": F.to_json(name) for name in nested_columns}
    ).drop(*nested_columns)


def with_id_lists(records: DataFrame) -> DataFrame:
    """Return the records with platforms and engines reduced to the id arrays `platform_ids` and `engine_ids`."""
    id_arrays = (
        F.col("platforms.id").alias("platform_ids"),
        F.col("game_engines.id").alias("engine_ids"),
    )
    return records.select(
        "id", "record_id", "name", "summary", "updated_at", *id_arrays
    )


def current_games(records: DataFrame) -> DataFrame:
    """Return the latest record for each game. A null `updated_at` sorts as oldest; ties go to the latest arrival.

    Each task keeps only its local latest record per game before the shuffle.
    """
    window = Window.partitionBy("id").orderBy(
        F.desc_nulls_last("updated_at"), F.desc("record_id")
    )
    return (
        records.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def filter_changed_games(incoming: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the incoming games that are missing from the catalogue or newer than the stored version."""
    version = F.struct("updated_at", "record_id")
    stored = catalogue.select(
        F.col("id").alias("stored_id"), version.alias("stored_edit")
    )
    return incoming.join(
        stored,
        (F.col("id") == F.col("stored_id")) & (version <= F.col("stored_edit")),
        "left_anti",
    )
