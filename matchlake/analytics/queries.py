"""Entry points that run the analytics reports on a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import (
    catalogue,
    circles,
    combat,
    loot,
    movement,
    networks,
    operations,
    players,
    ratings,
)
from matchlake.sources.snapshot import Snapshot
from matchlake.storage.warehouse import Change, scratch_warehouse


def player_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one scoreboard row per match and player."""
    return combat.player_match_summary(Snapshot(spark, folder).events)


def weapon_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hit rate of each weapon."""
    return combat.weapon_accuracy(Snapshot(spark, folder).events)


def weapon_damage_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate damage and headshots by weapon and 25-metre distance bucket."""
    return combat.weapon_damage_by_range(Snapshot(spark, folder).events)


def damage_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate damage and friendly fire by map, mode and damage type, with subtotals."""
    snapshot = Snapshot(spark, folder)
    return combat.damage_breakdown(snapshot.events, snapshot.manifests)


def kill_assists(spark: SparkSession, folder: str) -> DataFrame:
    """Find players other than the killer who damaged each victim in the 30 seconds before the kill."""
    return combat.kill_assists(Snapshot(spark, folder).events)


def kill_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile reported kills with logged kills to detect incomplete logs."""
    snapshot = Snapshot(spark, folder)
    return combat.kill_reconciliation(snapshot.documents, snapshot.events)


def headshot_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts with unusually high headshot rates."""
    return combat.headshot_outliers(Snapshot(spark, folder).events)


def position_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Build a heatmap of player positions for each map."""
    snapshot = Snapshot(spark, folder)
    return movement.position_heatmap(snapshot.events, snapshot.manifests)


def player_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute distance, top speed and implausible position jumps per match and player."""
    return movement.player_travel(Snapshot(spark, folder).events)


def replay_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Resample all player positions to aligned ten-second intervals."""
    return movement.replay_frames(Snapshot(spark, folder).events)


def landing_zone_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise early deaths and loot per landing zone."""
    snapshot = Snapshot(spark, folder)
    return movement.landing_zone_outcomes(snapshot.events, snapshot.manifests)


def zone_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise player transitions between named zones on each map."""
    snapshot = Snapshot(spark, folder)
    return movement.zone_transitions(snapshot.events, snapshot.manifests)


def enemy_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Find opponents who came within 50 metres of each other."""
    return movement.enemy_encounters(Snapshot(spark, folder).events)


def vehicle_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Pair vehicle entry and exit events into trips."""
    return movement.vehicle_trips(Snapshot(spark, folder).events)


def safe_zone_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Report which players stayed outside the safe zone and their distance from it."""
    return circles.safe_zone_exposure(Snapshot(spark, folder).events)


def safe_zone_phases(spark: SparkSession, folder: str) -> DataFrame:
    """Split each match into phases, one per announced safe zone."""
    return circles.safe_zone_phases(Snapshot(spark, folder).events)


def loot_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate item pickups and drops per named zone."""
    snapshot = Snapshot(spark, folder)
    return loot.loot_flow(snapshot.events, snapshot.manifests)


def loot_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find association rules for item types that players collect together."""
    return loot.loot_association_rules(Snapshot(spark, folder).events)


def team_results(spark: SparkSession, folder: str) -> DataFrame:
    """Compute totals per match and team."""
    return players.team_results(Snapshot(spark, folder).documents)


def player_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank human accounts within each game mode."""
    return players.player_leaderboard(Snapshot(spark, folder).documents)


def player_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each human account's names with their validity intervals."""
    return players.player_name_history(Snapshot(spark, folder).documents)


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly account retention by cohort."""
    return players.retention_cohorts(Snapshot(spark, folder).documents)


def survival_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the survival probability after each minute, per map."""
    return players.survival_curves(Snapshot(spark, folder).documents)


def skill_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Elo rating of every human account."""
    return ratings.skill_ratings(Snapshot(spark, folder).documents)


def teammate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of accounts that have played together."""
    return networks.teammate_groups(Snapshot(spark, folder).documents)


def skirmishes(spark: SparkSession, folder: str) -> DataFrame:
    """Group related hits into skirmishes."""
    return networks.skirmishes(Snapshot(spark, folder).events)


def kill_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find contiguous areas with high kill density."""
    snapshot = Snapshot(spark, folder)
    return networks.kill_hotspots(snapshot.events, snapshot.manifests)


def damage_graph_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score accounts by their centrality in the damage graph."""
    return networks.damage_graph_rank(Snapshot(spark, folder).events)


def telemetry_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate, late and incomplete events per match."""
    snapshot = Snapshot(spark, folder)
    return operations.telemetry_quality_report(snapshot.events, snapshot.manifests)


def ingestion_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sampled matches that reached each ingestion stage, per shard and day."""
    snapshot = Snapshot(spark, folder)
    return operations.ingestion_coverage(
        snapshot.samples, snapshot.documents, snapshot.manifests, snapshot.events
    )


def service_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid, malformed, throttled and failed responses and timeouts per endpoint and day."""
    snapshot = Snapshot(spark, folder)
    return operations.service_health(
        snapshot.samples, snapshot.match_responses, snapshot.log_responses
    )


def stale_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored manifests that differ from the latest match documents."""
    snapshot = Snapshot(spark, folder)
    return operations.stale_manifests(snapshot.manifests, snapshot.documents)


def daily_map_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count matches per map and day."""
    return operations.daily_map_activity(Snapshot(spark, folder).manifests)


def platform_engine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise game engine usage by platform."""
    return catalogue.platform_engine_counts(Snapshot(spark, folder).games)


def game_edit_history(spark: SparkSession, folder: str) -> DataFrame:
    """List each game's edits and changed fields, excluding no-op updates."""
    return catalogue.game_edit_history(Snapshot(spark, folder).games)


def sample_whole_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Take a deterministic one-in-ten sample of stored matches per map and mode, and write their complete logs."""
    snapshot = Snapshot(spark, folder)
    return operations.sample_whole_matches(
        snapshot.manifests, snapshot.events, scratch_warehouse(spark)
    )
