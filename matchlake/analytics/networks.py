"""Graph-based reports: teammate groups, skirmishes, kill hotspots and player ranking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.movement import map_cell
from matchlake.functions.numbers import (
    all_finite,
    bucket_index,
    finite_or_null,
    sum_or_zero,
)
from matchlake.functions.times import MICROS_PER_SECOND
from matchlake.operators.components import connected_components
from matchlake.operators.documents import extract_human_appearances, extract_rosters
from matchlake.operators.events import (
    DAMAGE,
    KILL,
    filter_by_type,
    select_deduplicated,
    with_event_micros,
    with_map_name,
)
from matchlake.operators.ordered import Ordering, with_row_number
from matchlake.operators.pagerank import pagerank
from matchlake.scratch import materialize

# Fights are short, so edges from this many consecutive periods are merged locally in one task before shuffling.
_PERIODS_PER_TASK = 128


def teammate_groups(documents: DataFrame) -> DataFrame:
    """Find connected components of human accounts linked by shared teams. `group_id` is the lowest account id."""
    players = materialize(
        extract_human_appearances(documents).selectExpr(
            "match_id", "id", "account_id AS node"
        )
    )
    team_key = ["match_id", "position"]
    members = extract_rosters(documents).select(
        *team_key, F.explode_outer("participants_data").alias("id")
    )
    members = materialize(
        members.join(players, ["match_id", "id"]).select(*team_key, "node")
    )
    # An edge from each member to the team's lowest account id connects the team without enumerating all pairs.
    anchors = members.groupBy(*team_key).agg(F.min("node").alias("anchor"))
    edges = (
        members.join(anchors, team_key)
        .filter("node <> anchor")
        .select("node", "anchor")
        .distinct()
    )
    accounts = _with_component(players.select("node").distinct(), edges)
    return accounts.join(accounts.groupBy("component").count(), "component").selectExpr(
        "node AS account_id", "component AS group_id", "count AS group_size"
    )


def skirmishes(events: DataFrame, seconds: int = 30) -> DataFrame:
    """Cluster each match's hits into fights, connecting hits that share a player and are at most `seconds` apart.

    A player's hits within one period of that length are always connected. The graph therefore has a node per
    player and period rather than per hit, and only adjacent periods need to be compared.
    """
    period_micros = seconds * MICROS_PER_SECOND
    period_hits = materialize(_hits_per_period(events, period_micros))
    player_hits = period_hits.withColumn(
        "player", F.explode(F.array("attacker", "victim"))
    )
    hit_edges = period_hits.select(
        _player_period_node("attacker").alias("a"),
        _player_period_node("victim").alias("b"),
    )
    edges = hit_edges.unionByName(_consecutive_period_edges(player_hits, period_micros))
    partitioned_edges = edges.repartition(
        "a.match_id", bucket_index("a.period", _PERIODS_PER_TASK)
    )
    is_attacker = F.col("player") == F.col("attacker")
    return (
        _with_component(
            player_hits.withColumn("node", _player_period_node("player")),
            partitioned_edges,
        )
        .groupBy("match_id", "component")
        .agg(
            F.min("first_seq").alias("first_seq"),
            F.timestamp_micros(F.min("first")).alias("started_at"),
            F.timestamp_micros(F.max("last")).alias("ended_at"),
            sum_or_zero("hits", where=is_attacker).alias("hits"),
            F.count_distinct("player").alias("players"),
            sum_or_zero("damage", where=is_attacker).alias("damage"),
        )
        .drop("component")
    )


def kill_hotspots(events: DataFrame, manifests: DataFrame) -> DataFrame:
    """Find each map's grid cells with above-average kills, and group adjacent ones into numbered hotspots."""
    hotspot_cells = materialize(_hotspot_cells(events, manifests))
    # Adjacency is symmetric, so four of the eight directions cover every pair.
    offsets = hotspot_cells.selectExpr(
        "node AS origin", "stack(4, 0, 1, 1, -1, 1, 0, 1, 1) AS (dx, dy)"
    )
    neighbour = F.struct(
        "origin.map_name",
        F.try_add("origin.cell_x", "dx").alias("cell_x"),
        F.try_add("origin.cell_y", "dy").alias("cell_y"),
    )
    cells = _with_component(
        hotspot_cells,
        offsets.select("origin", neighbour.alias("node")).join(
            hotspot_cells, "node", "left_semi"
        ),
    )
    hotspots = (
        cells.groupBy("component")
        .agg(F.sum("kills").alias("hotspot_kills"))
        .select("*", "component.*")
    )
    numbered = with_row_number(
        hotspots,
        Ordering(["map_name"], ["cell_x", "cell_y"], [F.col("cell_x")]),
        "hotspot",
    )
    return cells.join(numbered, "component").selectExpr(
        "node.*", "kills", "int(hotspot) AS hotspot", "hotspot_kills"
    )


def damage_graph_rank(events: DataFrame) -> DataFrame:
    """Rank accounts with PageRank over victim-to-attacker edges weighted by damage."""
    damage_events = (
        filter_by_type(events, DAMAGE)
        .filter(finite_or_null("damage") > 0)
        .filter("attacker.accountId <> victim.accountId")
    )
    hits = select_deduplicated(
        damage_events,
        "victim.accountId AS source",
        "attacker.accountId AS target",
        "damage",
    )
    edges = materialize(
        hits.groupBy("source", "target").agg(F.sum("damage").alias("weight"))
    )
    victim_counts = edges.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("victims")
    )
    ranked = pagerank(edges).join(victim_counts, "node", "left").fillna({"victims": 0})
    return ranked.withColumnRenamed("node", "account_id")


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _hits_per_period(events: DataFrame, period_micros: int) -> DataFrame:
    """Aggregate hits per match, period, attacker and victim, with the `first` and `last` hit timestamps."""
    pvp_damage = with_event_micros(filter_by_type(events, DAMAGE)).filter(
        "attacker.name <> victim.name"
    )
    hits = select_deduplicated(
        pvp_damage,
        "micros",
        "attacker.name AS attacker",
        "victim.name AS victim",
        damage=finite_or_null("damage"),
    )
    return hits.groupBy(
        "match_id",
        bucket_index("micros", period_micros).alias("period"),
        "attacker",
        "victim",
    ).agg(
        F.min("event_seq").alias("first_seq"),
        F.min("micros").alias("first"),
        F.max("micros").alias("last"),
        F.count("*").alias("hits"),
        F.sum("damage").alias("damage"),
    )


def _player_period_node(player_column: str, periods_ago: int = 0) -> Column:
    """Build the node id that represents all of a player's hits in one period."""
    return F.struct(
        "match_id",
        (F.col("period") - periods_ago).alias("period"),
        F.col(player_column).alias("player"),
    )


def _consecutive_period_edges(player_hits: DataFrame, max_gap_micros: int) -> DataFrame:
    """Build edges from a player's period to the previous one if the gap between hits is at most `max_gap_micros`."""
    keys = ["match_id", "player", "period"]
    hit_intervals = player_hits.groupBy(*keys).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    previous_periods = hit_intervals.drop("first").withColumn(
        "period", F.col("period") + 1
    )
    connected = (
        hit_intervals.drop("last")
        .join(previous_periods, keys)
        .filter(F.col("first") - F.col("last") <= max_gap_micros)
    )
    return connected.select(
        _player_period_node("player").alias("a"),
        _player_period_node("player", periods_ago=1).alias("b"),
    )


def _hotspot_cells(events: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the grid cells, as `node`, whose `kills` exceed their map's mean over cells with at least one kill."""
    valid_kills = filter_by_type(events, KILL).filter(
        all_finite("victim.location.x", "victim.location.y")
    )
    deaths = select_deduplicated(valid_kills, **map_cell("victim.location"))
    cells = (
        with_map_name(deaths.groupBy("match_id", "cell_x", "cell_y").count(), manifests)
        .filter("map_name IS NOT NULL")
        .groupBy("map_name", "cell_x", "cell_y")
        .agg(F.sum("count").alias("kills"))
    )
    hotspot_cells = cells.join(
        cells.groupBy("map_name").agg(F.avg("kills").alias("usual")), "map_name"
    ).filter("kills > usual")
    return hotspot_cells.select(
        F.struct("map_name", "cell_x", "cell_y").alias("node"), "kills"
    )
