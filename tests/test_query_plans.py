"""Test query plan properties that matter at scale but are not visible in results on small datasets."""

import re

import pytest

from matchlake.datasets import STANDARD
from matchlake.queries import named_queries
from matchlake.session import session_options
from tests.support import data_folder


@pytest.fixture
def plan_of(spark, capsys):
    def explain(name: str) -> str:
        with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            named_queries()[name](spark, data_folder("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", STANDARD)
def test_datasets_use_single_scan_with_column_pruning_and_filter_pushdown(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("Exchange|Python|Arrow", plan)
    assert f"EqualTo(_T,{STANDARD[name].tag})" in plan
    assert "killer" not in re.search("ReadSchema: .*", plan)[0]


@pytest.mark.parametrize(
    "name",
    [
        "player_travel",
        "safe_zone_exposure",
        "safe_zone_phases",
        "vehicle_trips",
        "telemetry_quality_report",
    ],
)
def test_window_queries_are_partitioned_by_slice(plan_of, name):
    assert re.search(r"hashpartitioning\(match_id#\d+, [^)]*_slice0", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "enemy_encounters",
        "kill_assists",
        "landing_zone_outcomes",
        "headshot_outliers",
        "daily_map_activity",
    ],
)
def test_joins_do_not_require_cartesian_product_or_broadcast(plan_of, name):
    assert not re.search("Cartesian|Broadcast", plan_of(name))


def test_first_kills_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("first_kills"))
