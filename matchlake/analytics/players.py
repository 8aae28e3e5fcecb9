"""Team and account reports derived from match documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.numbers import sum_or_zero
from matchlake.functions.times import utc_date
from matchlake.operators.documents import (
    extract_appearances,
    extract_participants_with_match_info,
    deduplicate_items,
    extract_human_appearances,
    is_human,
    extract_rosters,
)
from matchlake.operators.joins import join_null_safe
from matchlake.operators.ordered import (
    Ordering,
    with_preceding_aggregate,
    with_previous,
)
from matchlake.scratch import materialize


def team_results(documents: DataFrame) -> DataFrame:
    """Return each team's rank, member totals and top damage dealer.

    `members` counts the ids on the roster; `members_found` counts those with a participant record in the document.
    """
    teams = deduplicate_items(extract_rosters(documents)).withColumnsRenamed(
        {"id": "roster_id", "rank": "team_rank"}
    )
    team_cols = ["match_id", "roster_id", "team_rank", "won"]
    members = teams.select(
        *team_cols, F.explode_outer(F.array_distinct("participants_data")).alias("id")
    )
    players = extract_appearances(documents).select(
        "match_id", "id", "position", "name", "kills", "damage_dealt"
    )
    is_candidate = F.col("damage_dealt").isNotNull() & F.col("name").isNotNull()
    return (
        members.join(players, ["match_id", "id"], "left")
        .groupBy(*team_cols)
        .agg(
            F.count("id").alias("members"),
            F.count("position").alias("members_found"),
            sum_or_zero("kills").alias("kills"),
            sum_or_zero("damage_dealt").alias("damage_dealt"),
            F.min(F.when(is_candidate, F.struct(-F.col("damage_dealt"), "name")))[
                "name"
            ].alias("top_player"),
        )
    )


def player_leaderboard(documents: DataFrame) -> DataFrame:
    """Rank all human accounts within each game mode by wins, then kills. Ties share a rank.

    Ranks are computed on distinct scores and joined back to avoid shuffling all of a mode's accounts to one task.
    """
    accounts = materialize(
        extract_human_appearances(documents)
        .groupBy("game_mode", "account_id")
        .agg(
            F.count("*").alias("appearances"),
            F.count_if(F.col("win_place") == 1).alias("wins"),
            sum_or_zero("kills").alias("kills"),
            F.avg("damage_dealt").alias("mean_damage"),
        )
    )
    score_cols = ["game_mode", "wins", "kills"]
    # Bitwise NOT reverses the sort order of integers and, unlike negation, cannot overflow.
    wins_desc = F.bitwise_not("wins")
    kills_desc = F.bitwise_not("kills")
    scores = accounts.groupBy(*score_cols).count().withColumn("fewer_kills", kills_desc)
    rank_order = Ordering(["game_mode"], ["fewer_kills"], [wins_desc])
    ranks = with_preceding_aggregate(scores, rank_order, F.sum, F.col("count"), "ahead")
    return join_null_safe(
        accounts,
        ranks.select(*score_cols, (F.zeroifnull("ahead") + 1).alias("rank")),
        score_cols,
    )


def player_name_history(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history of human accounts, for mapping names in serving tables to accounts.

    Matches are ordered by start time, then id, and an account counts once per match. Reusing an earlier name creates
    a new `version`. `valid_to` is the start of the account's next version, or null for its current name.
    """
    participants = extract_participants_with_match_info(documents).filter(
        "player_id <> '' AND name <> '' AND created_at IS NOT NULL"
    )
    per_match = participants.filter(is_human("player_id")).groupBy(
        F.col("player_id").alias("account_id"), "match_id", "created_at"
    )
    names = materialize(
        per_match.agg(F.min_by("name", "position").alias("player_name"))
    )
    time_order = Ordering(
        ["account_id"],
        ["created_at", "match_id"],
        [F.floor(F.unix_seconds("created_at") / 3600)],
    )
    changed = (~F.col("player_name").eqNullSafe(F.col("previous.player_name"))).cast(
        "bigint"
    )
    flagged = materialize(
        with_previous(names, time_order, "player_name")
        .withColumn("starts", changed)
        .drop("previous")
    )
    versions = (
        with_preceding_aggregate(
            flagged, time_order, F.sum, F.col("starts"), "earlier_starts"
        )
        .groupBy(
            "account_id",
            F.expr("int(coalesce(earlier_starts, 0) + starts) AS version"),
            "player_name",
        )
        .agg(F.min("created_at").alias("valid_from"), F.count("*").alias("matches"))
    )
    end_times = versions.selectExpr(
        "account_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    history = versions.join(end_times, ["account_id", "version"], "left")
    return history.select(
        "account_id", "version", "player_name", "valid_from", "valid_to", "matches"
    )


def retention_cohorts(documents: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of accounts first seen in the same week. Weeks start on Monday."""
    appearances = extract_human_appearances(documents).filter("created_at IS NOT NULL")
    return (
        appearances.groupBy("account_id")
        # The set stays small even for very active accounts: at most one entry per calendar week.
        .agg(F.collect_set(F.trunc(utc_date("created_at"), "week")).alias("weeks"))
        .select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(F.count("*").alias("active_accounts"))
        .withColumn(
            "cohort_size",
            F.max("active_accounts").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_accounts") / F.col("cohort_size"))
    )


def survival_curves(documents: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival probability after each minute, per map. Survivors are right-censored."""
    counts = (
        extract_appearances(documents)
        .filter("time_survived >= 0")
        .groupBy("map_name", F.expr("time_survived DIV 60").alias("match_minute"))
        .agg(
            F.count("*").alias("leaving"),
            F.count_if(F.col("death_type") != "alive").alias("deaths"),
        )
    )
    window = Window.partitionBy("map_name")
    return (
        counts.withColumn(
            "at_risk", F.sum("leaving").over(window.orderBy(F.desc("match_minute")))
        )
        .withColumn(
            "survival",
            F.product(1 - F.col("deaths") / F.col("at_risk")).over(
                window.orderBy("match_minute")
            ),
        )
        .select("map_name", "match_minute", "at_risk", "deaths", "survival")
    )
