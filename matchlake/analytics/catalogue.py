"""Reports on the game catalogue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.games import NESTED_COLUMNS, current_games
from matchlake.operators.ordered import Ordering, with_previous
from matchlake.scratch import materialize

_EDITABLE_COLUMNS = ("name", "summary", *NESTED_COLUMNS)


def platform_engine_counts(records: DataFrame) -> DataFrame:
    """Count current games per platform and engine. Games with no platform or engine are grouped under null.

    `platform_share` is a fraction of the platform's games, so shares can sum to over 1 if games have several engines.
    """
    games = materialize(current_games(records).select("platforms", "game_engines"))
    platform_ids, engine_ids = (
        F.array_distinct(F.array_compact(f"{name}.id"))
        for name in ("platforms", "game_engines")
    )
    pair_counts = (
        games.withColumn("platform_id", F.explode_outer(platform_ids))
        .select("platform_id", F.posexplode_outer(engine_ids).alias("nth", "engine_id"))
        .groupBy("platform_id", "engine_id")
        .agg(
            F.count("*").alias("games"),
            F.count_if(F.zeroifnull("nth") == 0).alias("by_first_engine"),
        )
    )
    platform_total = F.sum("by_first_engine").over(Window.partitionBy("platform_id"))
    return (
        pair_counts.withColumn("platform_share", F.col("games") / platform_total)
        .join(
            _most_common_names(games, "platforms").toDF("platform_id", "platform_name"),
            "platform_id",
            "left",
        )
        .join(
            _most_common_names(games, "game_engines").toDF("engine_id", "engine_name"),
            "engine_id",
            "left",
        )
        .select(
            "platform_id",
            "engine_id",
            "platform_name",
            "engine_name",
            "games",
            "platform_share",
        )
    )


def game_edit_history(records: DataFrame) -> DataFrame:
    """Return each game's first record and every later record that modifies it, with the `changed` fields.

    Records are ordered by update time, not arrival time. Only hashes of the fields are sorted and compared.
    """
    field_hashes = (
        F.md5(F.to_json(F.struct(name))).alias(name) for name in _EDITABLE_COLUMNS
    )
    versions = records.select("id", "record_id", "updated_at", *field_hashes)
    time_bucket = F.shiftright("updated_at", 22)
    edit_ordering = Ordering(["id"], ["updated_at", "record_id"], [time_bucket])
    changed_fields = F.array_compact(
        F.array(
            *(
                F.when(F.col(name) != F.col(f"previous.{name}"), name)
                for name in _EDITABLE_COLUMNS
            )
        )
    )
    return (
        with_previous(versions, edit_ordering, *_EDITABLE_COLUMNS)
        .withColumn("changed", changed_fields)
        .filter("previous IS NULL OR size(changed) > 0")
        .selectExpr(
            "id",
            "record_id",
            "updated_at",
            "previous.record_id AS previous_record_id",
            "changed",
        )
    )


def _most_common_names(games: DataFrame, array_column: str) -> DataFrame:
    """Return the most frequent name for each id, taking the lexicographically smallest on ties."""
    name_counts = (
        games.select(F.inline(array_column)).dropna().groupBy("id", "name").count()
    )
    return name_counts.groupBy("id").agg(
        F.min(F.struct(-F.col("count"), "name"))["name"]
    )
