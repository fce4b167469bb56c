"""Test table loading: schema validation, idempotency, crash recovery and out-of-order batches."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from chaincrew.plans.charts.tables import pooled_seasons_report
from chaincrew.plans.loading.bucketed import load_bucketed_tables
from chaincrew.plans.loading.charting import (
    latest_charting,
    merge_charting,
    merge_delivery,
)
from chaincrew.plans.loading.play_tables import (
    plays_with_charting,
    plays_with_participation,
)
from chaincrew.plans.loading.provider_files import load_season
from chaincrew.plans.loading.raw import load_raw_tables
from chaincrew.plans.loading.revisions import play_epa_history, upsert_plays
from chaincrew.plans.loading.seasons import reload_and_refresh, replace_seasons
from chaincrew.plans.loading.team_weeks import update_team_weeks
from chaincrew.plans.quality.validation import validate_plays
from chaincrew.sources import files
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import CHARTING, PARTICIPATION, PLAYS, SchemaError
from chaincrew.sources.site import chart_path
from chaincrew.sources.stored import StoredTable, overwrite_table
from tests.comparing import assert_matches_definition, get_query_plan, to_sorted_rows
from tests.interruptions import Stopped, read_file_contents, crash_before_call
from tests.league import (
    make_download,
    make_charting_row,
    make_participation_row,
    make_play,
)


def make_plays_for_both_teams(epa: float, **overrides) -> list[dict]:
    """Return one play per team, the minimum for both to appear on the EPA chart."""
    return [
        make_play(1, epa=epa, **overrides),
        make_play(2, epa=-epa, posteam="B", defteam="A", **overrides),
    ]


ORIGINAL_PLAYS = make_plays_for_both_teams(1.0) + make_plays_for_both_teams(
    9.0, season=2022, game_id="G0"
)
RELOADED_PLAYS = [
    row
    for download_id, epa in {1: 2.0, 2: 3.0, 3: 2.0, 4: 8.0}.items()
    for row in make_plays_for_both_teams(epa, download_id=download_id)
]
DOWNLOADS = [
    make_download(n, day=n, status=500 if n == 4 else 200) for n in range(1, 6)
]


def test_raw_load_is_idempotent_and_usable_as_input(spark, sample_dir, out_dir):
    load_raw_tables(spark, sample_dir, out_dir)
    assert_matches_definition(
        load_raw_tables(spark, sample_dir, out_dir), load_raw_tables, sample_dir
    )

    report = pooled_seasons_report(spark, out_dir)
    assert_matches_definition(report, pooled_seasons_report, sample_dir)
    assert "PartitionFilters: [season" in get_query_plan(report)


def test_missing_column_raises_schema_error_before_writing(spark, league, out_dir):
    data_dir = league(plays=ORIGINAL_PLAYS)
    path = CHARTING.path(data_dir)
    pq.write_table(pq.read_table(path).drop_columns("nflverse_play_id"), path)
    with pytest.raises(
        SchemaError, match="charting lacks required columns: nflverse_play_id"
    ):
        load_raw_tables(spark, data_dir, out_dir)
    assert not Path(out_dir).exists()


def test_raw_load_rejects_same_input_and_output_dir(spark, league):
    data_dir = league(plays=ORIGINAL_PLAYS)
    with pytest.raises(ValueError, match="another out_dir"):
        load_raw_tables(spark, data_dir, f"file://{data_dir}/")


def test_load_season_casts_floats_and_preserves_extra_columns_and_other_seasons(
    spark, tmp_path
):
    def ingest(season: int, play_ids: list[float]) -> None:
        source_path = str(tmp_path / f"{season}-{len(play_ids)}.parquet")
        string_values = pa.array(["x"] * len(play_ids), pa.string())
        columns = {
            "old_game_id": string_values,
            "play_id": pa.array(play_ids, pa.float32()),
            "extra": string_values,
        }
        pq.write_table(pa.table(columns), source_path)
        load_season(spark, source_path, "participation", season, str(tmp_path))

    ingest(2022, [7.0])
    ingest(2023, [8.0])
    ingest(2023, [1.0, 2.5, float("nan")])
    ingest(2022, [])
    stored = read_table(spark, str(tmp_path), PARTICIPATION)
    assert to_sorted_rows(stored, "season", "play_id", "extra") == [
        (2022, 7, "x"),
        (2023, 1, "x"),
        (2023, None, "x"),
        (2023, None, "x"),
    ]


def test_failed_write_preserves_existing_partitions(spark, league, out_dir):
    plays = read_table(spark, league(plays=ORIGINAL_PLAYS), PLAYS)
    table = StoredTable.starting_as(plays, out_dir)
    failing_expr = when(col("play_id") == 2, raise_error("lost")).otherwise(0.0)
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.replace_partitions(
            plays.repartition(2, "play_id").withColumn("epa", failing_expr)
        )
    assert to_sorted_rows(table.read()) == to_sorted_rows(plays)


@pytest.mark.parametrize("rename", range(1, 6))
def test_partition_swap_interrupted_at_any_rename_preserves_table(
    spark, league, out_dir, rename
):
    plays = read_table(spark, league(plays=ORIGINAL_PLAYS), PLAYS)
    new_plays = read_table(
        spark, league(plays=[make_play(7), make_play(8, season=2024)]), PLAYS
    )
    table = StoredTable.starting_as(plays, PLAYS.path(out_dir))
    with crash_before_call(files.FileSystem, "move_into_place", rename), pytest.raises(
        Stopped
    ):
        table.replace_partitions(new_plays, covering=[(2022,)])
    assert to_sorted_rows(
        read_table(spark, out_dir, PLAYS), *plays.columns
    ) == to_sorted_rows(plays)
    assert to_sorted_rows(table.read()) == to_sorted_rows(plays)

    table.replace_partitions(new_plays, covering=[(2022,)])
    assert to_sorted_rows(
        read_table(spark, out_dir, PLAYS), *plays.columns
    ) == to_sorted_rows(new_plays)


@pytest.mark.parametrize("job", [replace_seasons, upsert_plays, play_epa_history])
def test_job_recovers_from_crash_during_partition_swap(spark, league, out_dir, job):
    data_dir = league(
        plays=[*ORIGINAL_PLAYS, make_play(3)],
        downloads=DOWNLOADS,
        play_reloads=RELOADED_PLAYS,
    )
    with crash_before_call(files.FileSystem, "move_into_place", 3), pytest.raises(
        Stopped
    ):
        job(spark, data_dir, out_dir)
    assert not list(Path(out_dir).glob("*/season=2023"))
    assert_matches_definition(job(spark, data_dir, out_dir), job, data_dir)


def test_replaced_files_are_deleted_only_by_the_run_that_wrote_them(
    spark, league, out_dir, monkeypatch
):
    plays = read_table(spark, league(plays=make_plays_for_both_teams(1.0)), PLAYS)
    table = StoredTable.like(plays, PLAYS.path(out_dir))
    table.replace_all(plays)
    table.replace_all(plays)
    assert [path.name for path in Path(out_dir).iterdir()] == ["plays.parquet"]

    original_files = read_file_contents(table.path)
    monkeypatch.setattr(files, "_own_versions", {})
    table.replace_all(plays)
    (backup_dir,) = Path(out_dir, "_replaced", "plays.parquet").iterdir()
    assert read_file_contents(backup_dir) == original_files


def test_failed_overwrite_leaves_derived_table_unchanged(spark, league, out_dir):
    plays = read_table(spark, league(plays=ORIGINAL_PLAYS), PLAYS)
    overwrite_table(plays, out_dir)
    original_files = read_file_contents(out_dir)
    with pytest.raises(SparkRuntimeException, match="lost"):
        overwrite_table(
            plays.withColumn("epa", raise_error("lost").cast("double")), out_dir
        )
    assert read_file_contents(out_dir) == original_files
    one_season = plays.filter("season = 2023")
    assert (
        to_sorted_rows(overwrite_table(one_season, out_dir))
        == to_sorted_rows(one_season)
        != to_sorted_rows(plays)
    )


def test_replaced_folder_is_backed_up_unless_written_by_current_run(spark, tmp_path):
    for name in ("model", "second", "third"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "weights").write_text(name)
    file_system = files.FileSystem(spark, str(tmp_path))
    for name in ("second", "third"):
        file_system.replace_folder(f"{tmp_path}/{name}", f"{tmp_path}/model")
    assert read_file_contents(tmp_path / "model") == {"weights": b"third"}
    assert list(read_file_contents(tmp_path / "_replaced").values()) == [b"model"]


def test_bucketed_load_does_not_overwrite_existing_tables(spark, league, out_dir):
    spark.sql(f"CREATE DATABASE reloaded LOCATION '{out_dir}'")
    source = load_bucketed_tables(spark, league(plays=ORIGINAL_PLAYS), "reloaded", 2)
    with pytest.raises(ValueError, match="holds a copy already"):
        load_bucketed_tables(spark, league(plays=[make_play(99)]), "reloaded", 2)
    assert read_table(spark, source, PLAYS).count() == len(ORIGINAL_PLAYS)


def test_full_load_drops_seasons_missing_from_source(spark, league, out_dir):
    load_raw_tables(spark, league(plays=ORIGINAL_PLAYS), out_dir)
    load_summary = load_raw_tables(spark, league(plays=[make_play(1)]), out_dir)
    assert [row[:3] for row in to_sorted_rows(load_summary)] == [
        ("plays", 2023, 1),
        ("teams", None, 2),
    ]


@pytest.mark.parametrize("job", [replace_seasons, reload_and_refresh])
def test_job_rejects_stored_table_with_mismatched_schema(spark, league, out_dir, job):
    data_dir = league(
        plays=ORIGINAL_PLAYS, downloads=DOWNLOADS, play_reloads=RELOADED_PLAYS
    )
    load_raw_tables(spark, data_dir, out_dir)
    original_files = read_file_contents(out_dir)
    with pytest.raises(SchemaError, match="description, download_id"):
        job(spark, data_dir, out_dir)
    assert read_file_contents(out_dir) == original_files


@pytest.mark.parametrize(
    "job", [replace_seasons, reload_and_refresh, upsert_plays, play_epa_history]
)
def test_job_handles_late_arriving_download(spark, league, out_dir, job):
    partial_downloads = [
        download for download in DOWNLOADS if download["download_id"] != 2
    ]
    job(
        spark,
        league(
            plays=ORIGINAL_PLAYS,
            downloads=partial_downloads,
            play_reloads=RELOADED_PLAYS,
        ),
        out_dir,
    )
    complete_dir = league(
        plays=ORIGINAL_PLAYS, downloads=DOWNLOADS, play_reloads=RELOADED_PLAYS
    )
    assert_matches_definition(job(spark, complete_dir, out_dir), job, complete_dir)


@pytest.mark.parametrize(
    ("job", "log_entry"),
    [(reload_and_refresh, 3), (upsert_plays, 1), (play_epa_history, 1)],
)
def test_job_recovers_from_crash_before_logging_and_rerun_is_noop(
    spark, league, out_dir, job, log_entry
):
    data_dir = league(
        plays=ORIGINAL_PLAYS, downloads=DOWNLOADS, play_reloads=RELOADED_PLAYS
    )
    with crash_before_call(StoredTable, "append", log_entry), pytest.raises(Stopped):
        job(spark, data_dir, out_dir)
    assert_matches_definition(job(spark, data_dir, out_dir), job, data_dir)

    files_after_recovery = read_file_contents(out_dir)
    job(spark, data_dir, out_dir)
    assert read_file_contents(out_dir) == files_after_recovery


def test_refresh_logs_every_download_and_republishes_only_affected_season(
    spark, league, out_dir
):
    reload_and_refresh(spark, league(plays=ORIGINAL_PLAYS), out_dir)
    unaffected_chart = Path(chart_path(f"{out_dir}/charts", 2022, "epa"))
    original_mtime = unaffected_chart.stat().st_mtime_ns

    data_dir = league(
        plays=ORIGINAL_PLAYS, downloads=DOWNLOADS[2:], play_reloads=RELOADED_PLAYS
    )
    reload_and_refresh(spark, data_dir, out_dir, charts=["qb_pa"])

    assert Path(chart_path(f"{out_dir}/charts", 2023, "qb_pa")).exists()
    log = spark.read.parquet(f"{out_dir}/download_log")
    assert to_sorted_rows(log, "download_id", "outcome") == [
        (3, "replaced"),
        (4, "failed"),
        (5, "empty"),
    ]
    chart = json.loads(Path(chart_path(f"{out_dir}/charts", 2023, "epa")).read_text())
    assert chart[0]["data"] == {"x": 2.0, "y": -2.0}
    assert unaffected_chart.stat().st_mtime_ns == original_mtime


def test_upsert_can_move_all_plays_out_of_a_season(spark, league):
    data_dir = league(
        plays=make_plays_for_both_teams(1.0, season=2022),
        downloads=DOWNLOADS[:1],
        play_reloads=RELOADED_PLAYS,
    )
    assert to_sorted_rows(
        upsert_plays(spark, data_dir), "season", "play_id", "is_new"
    ) == [
        (2023, 1, False),
        (2023, 2, False),
    ]


def test_charting_merge_handles_out_of_order_and_overlapping_batches(
    spark, messy_dir, out_dir
):
    charting = read_table(spark, messy_dir, CHARTING)
    is_later_game = col("game_id") >= "g"
    for batch_filter in (
        "charting_id % 2 = 1",
        ~is_later_game,
        "game_id is null",
        is_later_game,
    ):
        merge_delivery(charting.filter(batch_filter), out_dir)

    latest = latest_charting(charting, out_dir).read()
    assert_matches_definition(latest, merge_charting, messy_dir)
    null_key_rows = charting.filter("game_id is null or play_id is null").distinct()
    quarantined = spark.read.parquet(f"{out_dir}/charting_quarantine")
    assert to_sorted_rows(quarantined, *charting.columns) == to_sorted_rows(
        null_key_rows
    )


def test_charting_merge_rewrites_only_affected_week_partitions(spark, league, out_dir):
    def merge_and_read_latest(*rows: dict) -> list[tuple]:
        charting = read_table(spark, league(charting=list(rows)), CHARTING)
        merge_delivery(charting, out_dir)
        return to_sorted_rows(
            latest_charting(charting, out_dir).read(), "game_id", "week", "n_versions"
        )

    merge_and_read_latest(
        make_charting_row(1, "G1", week=1), make_charting_row(2, "G2", week=2)
    )
    first_week_files = read_file_contents(
        f"{out_dir}/latest_charting/season=2023/week=1"
    )
    assert merge_and_read_latest(make_charting_row(2, "G2", week=3, charting_id=9)) == [
        ("G1", 1, 1),
        ("G2", 3, 2),
    ]
    assert (
        read_file_contents(f"{out_dir}/latest_charting/season=2023/week=1")
        == first_week_files
        != {}
    )


def test_reloading_a_week_replaces_only_its_aggregates(spark, league, out_dir):
    def load_batch(*plays: dict) -> None:
        update_team_weeks(read_table(spark, league(plays=list(plays)), PLAYS), out_dir)

    load_batch(make_play(1, week=1), make_play(2, week=2), make_play(3, week=3))
    first_week_files = read_file_contents(f"{out_dir}/team_weeks/season=2023/week=1")
    load_batch(make_play(2, week=2, epa=4.0))
    load_batch(make_play(3, week=3, **{"pass": 0}))

    offenses = spark.read.parquet(f"{out_dir}/team_weeks").filter("side = 'offense'")
    assert to_sorted_rows(offenses, "week", "n_plays", "epa_sum") == [
        (1, 1, 0.5),
        (2, 1, 4.0),
    ]
    assert (
        read_file_contents(f"{out_dir}/team_weeks/season=2023/week=1")
        == first_week_files
    )


def test_union_of_clean_and_quarantined_plays_equals_deduplicated_input(
    spark, messy_dir, out_dir
):
    validate_plays(spark, messy_dir, out_dir)
    clean = spark.read.parquet(f"{out_dir}/clean_plays")
    quarantined = spark.read.parquet(f"{out_dir}/quarantined_plays").drop("reasons")
    plays = read_table(spark, messy_dir, PLAYS)
    assert to_sorted_rows(
        clean.unionByName(quarantined), *plays.columns
    ) == to_sorted_rows(plays.distinct())


@pytest.mark.parametrize(
    ("job", "side_table"),
    [(plays_with_participation, PARTICIPATION), (plays_with_charting, CHARTING)],
)
def test_joined_tables_keep_all_columns(spark, league, out_dir, job, side_table):
    data_dir = league(
        plays=ORIGINAL_PLAYS,
        participation=[make_participation_row(1)],
        charting=[make_charting_row(1)],
    )
    job(spark, data_dir, out_dir)
    stored = spark.read.parquet(f"{out_dir}/{job.__name__}/season=2023")
    for table in (PLAYS, side_table):
        assert set(read_table(spark, data_dir, table).columns) - set(
            stored.columns
        ) == {"season"}


def test_participation_join_processes_a_game_in_one_task(
    spark_at_scale, league, out_dir
):
    plays = [make_play(n) for n in (*range(40), 1)] + [
        make_play(50, game_id="G2", old_game_id=None)
    ]
    lineups = [make_participation_row(n) for n in (*range(30), 1, None)] + [
        make_participation_row(50, old_game_id=None)
    ]
    data_dir = league(plays=plays, participation=lineups)
    result = plays_with_participation(spark_at_scale, data_dir, out_dir)
    assert_matches_definition(result, plays_with_participation, data_dir)
    stored = spark_at_scale.read.parquet(f"{out_dir}/plays_with_participation")
    assert (
        stored.filter("game_id = 'G1'").select("_metadata.file_name").distinct().count()
        == 1
    )
    assert not [name for name in stored.columns if name.startswith("_")]
