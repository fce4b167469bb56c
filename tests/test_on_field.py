"""Test joining players to plays and computing player on/off metrics."""

import pytest

from chaincrew.operators import membership
from chaincrew.plans.players.on_field import player_on_off, player_snap_counts
from chaincrew.sources.inputs import read_table
from tests.comparing import (
    assert_matches_definition,
    capture_executed_plans,
    to_sorted_rows,
)
from tests.league import make_participation_row, make_play


@pytest.mark.parametrize("extreme", [float("inf"), 1e18, -1e300])
def test_on_field_outlier_does_not_affect_off_field_mean(spark, league, extreme):
    plays = [make_play(1, epa=extreme), make_play(2, epa=0.5), make_play(3, epa=1.5)]
    lineups = [
        make_participation_row(n, offense_players=ids)
        for n, ids in enumerate(["a", "b", "a;b"], 1)
    ]
    result = player_on_off(spark, league(plays=plays, participation=lineups))
    assert to_sorted_rows(result, "player_id", "epa_on", "epa_off") == [
        ("a", extreme / 2, 0.5),
        ("b", 1.0, extreme),
    ]


def test_snap_counts_handle_null_keys_duplicates_and_empty_lists(
    spark_at_scale, league
):
    plays = [
        make_play(1),
        make_play(1),
        make_play(2),
        make_play(3),
        make_play(4, posteam=None),
        make_play(5, old_game_id=None),
    ]
    plays += [
        make_play(1 << 40),
        make_play(1, game_id="G2", old_game_id="old-G1"),
        make_play(6),
    ]
    lineups = [
        make_participation_row(1, offense_players="a;b"),
        make_participation_row(1, offense_players=" b ;c"),
        make_participation_row(2, offense_players="a;;a", defense_players=""),
        *[make_participation_row(3)] * 2,
        make_participation_row(4, offense_players="a", defense_players="x"),
        make_participation_row(5, old_game_id=None, offense_players="nobody"),
        make_participation_row(None, offense_players="nobody"),
        make_participation_row(1 << 40, offense_players="a"),
    ]
    result = player_snap_counts(
        spark_at_scale, league(plays=plays, participation=lineups)
    )
    assert to_sorted_rows(result) == [
        ("G1", "defense", "B", "x", 1, 1.0),
        ("G1", "offense", "A", "a", 3, 1.0),
        ("G1", "offense", "A", "b", 1, 1 / 3),
        ("G1", "offense", "A", "c", 1, 1 / 3),
        *(("G2", "offense", "A", player, 1, 1.0) for player in "abc"),
    ]


def test_snap_counts_do_not_shuffle_between_join_and_explode(spark_at_scale, messy_dir):
    session = spark_at_scale.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", True)
    plans = capture_executed_plans(
        session, lambda: player_snap_counts(session, messy_dir)
    )
    (plan,) = (plan for plan in plans if "posexplode" in plan)
    join_to_explode_plan = plan.partition("Generate")[2].partition(
        "SortMergeJoin Inner"
    )[0]
    assert "Exchange" not in join_to_explode_plan
    assert "SortMergeJoin Inner" in plan


def test_duplicate_detection_false_positives_do_not_drop_players(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(membership, "BITMAP_WORDS", 1)
    assert_matches_definition(
        player_snap_counts(spark, messy_dir), player_snap_counts, messy_dir
    )
