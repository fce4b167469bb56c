"""Tests for physical plans: column pruning, predicate pushdown, scan counts and shuffles."""

import re
from pathlib import Path

import pytest

from chaincrew.cli import main
from chaincrew.jobs import JOBS
from chaincrew.plans.charts import catalog
from chaincrew.plans.charts.inputs import ChartInputs
from chaincrew.plans.charts.publishing import refresh_all_charts
from chaincrew.plans.charts.records import build_chart_records
from chaincrew.plans.charts.tables import chart_exclusions, team_epa
from chaincrew.plans.loading.raw import load_raw_tables
from chaincrew.plans.models.game_flow import game_excitement
from chaincrew.plans.teams.efficiency import team_rankings
from chaincrew.plans.teams.play_design import tag_lift
from chaincrew.plans.teams.possessions import drive_summaries
from chaincrew.plans.teams.spread import sample_plays_per_team
from chaincrew.plans.teams.tendencies import play_call_sequences
from chaincrew.streaming.teams import stream_game_state
from tests.comparing import (
    assert_matches_definition,
    get_query_plan,
    capture_executed_plans,
    to_sorted_rows,
)


def get_scanned_columns(plan: str, table: str) -> list[set[str]]:
    """Return the set of columns read by each scan of the table."""
    read_schemas = re.findall(
        rf"Location: .*/{table}\.parquet.*\n(?:.+\n)*?ReadSchema: (.*)", plan
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in read_schemas]


def count_shuffles_by_play(plan: str) -> int:
    return len(re.findall(r"hashpartitioning\([^)]*play_id", plan))


def test_filters_and_projections_are_pushed_down(spark, sample_dir):
    plan = get_query_plan(team_epa(spark, sample_dir))
    join_keys = {"season", "old_game_id", "play_id"}
    assert get_scanned_columns(plan, "plays") == [
        join_keys | {"posteam", "defteam", "pass", "rush", "epa"}
    ]
    assert {*map(frozenset, get_scanned_columns(plan, "participation"))} == {
        frozenset(join_keys)
    }
    assert "PushedFilters: [Or(EqualTo(pass,1),EqualTo(rush,1))]" in plan


def test_plays_are_aggregated_before_participation_join(spark_at_scale, sample_dir):
    result_df = team_epa(spark_at_scale, sample_dir)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("participation.parquet") == 1
    (plays_scan_stage,) = (
        stage for stage in plan.split("Exchange") if "plays.parquet" in stage
    )
    assert "partial_count" in plays_scan_stage.partition("plays.parquet")[0]


def test_full_refresh_reads_participation_and_charting_in_one_query_each(
    spark, sample_dir
):
    plans = capture_executed_plans(
        spark, lambda: refresh_all_charts(spark, sample_dir).collect()
    )
    tables = ("plays", "participation", "charting")
    assert [sum(f"/{table}.parquet" in plan for plan in plans) for table in tables] == [
        5,
        1,
        1,
    ]
    assert (
        "from_json(StructField" in plans[-1] and "from_json(ArrayType" not in plans[-1]
    )


@pytest.mark.parametrize("job", [game_excitement, stream_game_state])
def test_skewed_game_is_partitioned_by_block_after_join(spark_at_scale, messy_dir, job):
    plans = capture_executed_plans(
        spark_at_scale, lambda: job(spark_at_scale, messy_dir).collect()
    )
    window_plans = [plan for plan in plans if "Window" in plan and "_block" in plan]
    assert window_plans
    assert all(
        re.search(r"hashpartitioning\([^)]*_block", plan) for plan in window_plans
    )


@pytest.mark.parametrize("name", ["team_success", "off_motion", "chart_short_yardage"])
def test_single_season_report_prunes_other_partitions(spark, messy_dir, out_dir, name):
    load_raw_tables(spark, messy_dir, out_dir)
    for file in Path(out_dir).glob("*/season=2023/*.parquet"):
        file.write_bytes(b"damaged on purpose")
    expected = to_sorted_rows(JOBS[name](spark, messy_dir).filter("season = 2022"))
    assert to_sorted_rows(JOBS[name](spark, out_dir, seasons=[2022])) == expected != []


def test_deduplication_uses_hash_aggregation(spark, sample_dir):
    assert "SortAggregate" not in get_query_plan(team_rankings(spark, sample_dir))


def test_deduplication_reads_only_required_columns(spark, sample_dir):
    (scanned_columns,) = get_scanned_columns(
        get_query_plan(team_rankings(spark, sample_dir)), "plays"
    )
    assert scanned_columns == {
        "season",
        "game_id",
        "play_id",
        "posteam",
        "defteam",
        "pass",
        "rush",
        "epa",
    }


def test_all_26_team_charts_share_three_scans_of_plays(spark, sample_dir):
    charts = catalog.get_charts_by_name(
        name for name in catalog.PUBLISHED_CHARTS if name != "qb_pa"
    )
    records_df = build_chart_records(ChartInputs.from_folder(spark, sample_dir), charts)
    assert len(get_scanned_columns(get_query_plan(records_df), "plays")) == 3


def test_deduplication_and_charting_join_share_a_shuffle(spark_at_scale, sample_dir):
    assert (
        count_shuffles_by_play(get_query_plan(tag_lift(spark_at_scale, sample_dir)))
        == 2
    )


@pytest.mark.parametrize("job", [drive_summaries, play_call_sequences])
def test_drive_level_jobs_shuffle_plays_once_before_final_aggregation(
    spark, sample_dir, job
):
    assert get_query_plan(job(spark, sample_dir)).count("hashpartitioning(") == 2


def test_sampling_applies_partial_limit_before_shuffle_by_team(spark, sample_dir):
    assert "row_number(), 100, Partial" in get_query_plan(
        sample_plays_per_team(spark, sample_dir)
    )


def test_bucketed_tables_give_the_same_results_without_shuffling_plays(
    spark_at_scale, messy_dir, tmp_path
):
    spark_at_scale.sql(f"CREATE DATABASE bucketed LOCATION '{tmp_path}'")
    main(["bucket", "bucketed", "4", "--data", messy_dir])
    for job in (team_rankings, tag_lift, chart_exclusions):
        result_df = job(spark_at_scale, "catalog:bucketed")
        assert count_shuffles_by_play(get_query_plan(result_df)) == 0
        assert_matches_definition(result_df, job, messy_dir)
