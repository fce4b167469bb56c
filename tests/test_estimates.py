"""Validate sketches, samples, confidence intervals and nearest neighbors against exact results."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from chaincrew.plans.players.passing import similar_passers
from chaincrew.plans.players.sketches import (
    PERCENTILES,
    approx_distinct_players,
    approx_epa_quantiles,
)
from chaincrew.plans.teams.spread import bootstrap_epa_intervals, sample_plays_per_team
from chaincrew.sources.schemas import PLAYS
from tests.comparing import assert_same_rows, query, to_sorted_rows


def test_approx_percentile_rank_error_is_within_one_percent(spark, data_dir):
    dropbacks = query(
        "FROM all_plays WHERE pass = 1 AND passer_player_id IS NOT NULL AND isfinite(epa)",
        data_dir,
    )
    epa_by_group = {
        (season, "league", None): epa for season, epa in dropbacks.groupby("season").epa
    }
    for (season, passer), epa in dropbacks.groupby(["season", "passer_player_id"]).epa:
        epa_by_group[season, "passer", passer] = epa

    estimates = {
        row[:3]: row for row in approx_epa_quantiles(spark, data_dir).collect()
    }

    assert estimates.keys() == epa_by_group.keys()
    for key, epa in epa_by_group.items():
        assert estimates[key].n_plays == len(epa)
        for column, quantile in PERCENTILES.items():
            ranks = np.flatnonzero(np.sort(epa) == estimates[key][column]) + 1
            assert np.abs(ranks - quantile * len(epa)).min() <= 0.01 * len(epa) + 1


def test_approx_distinct_player_counts_are_within_five_percent(
    spark, data_dir, out_dir
):
    exact = query(
        """
        SELECT season, possession_team AS team, count(DISTINCT n) AS n_rows,
            count(DISTINCT trim(piece)) AS n_players
        FROM (
            SELECT *, unnest(string_split(offense_players, ';')) AS piece
            FROM (SELECT *, row_number() OVER () AS n FROM participation)
        )
        WHERE possession_team IS NOT NULL AND trim(piece) <> ''
        GROUP BY CUBE (season, possession_team)
        """,
        data_dir,
    ).replace({np.nan: None})

    estimates = {
        row[1:3]: row
        for row in approx_distinct_players(spark, data_dir, out_dir).collect()
    }

    assert len(estimates) == len(exact)
    for expected in exact.itertuples():
        row = estimates[expected.season, expected.team]
        scope_columns = [
            column for column in ("team", "season") if row[column] is not None
        ]
        assert (row.scope, row.n_rows) == (
            "_".join(scope_columns) or "all",
            expected.n_rows,
        )
        assert row.n_players == pytest.approx(expected.n_players, rel=0.05, abs=2)
    assert spark.read.parquet(f"{out_dir}/player_sketches").count() == len(
        exact.dropna()
    )


def test_bootstrap_intervals_agree_with_the_standard_error(spark, data_dir):
    group_keys = ["season", "side", "team"]
    plays = query("FROM rated_sides WHERE isfinite(epa)", data_dir)
    exact = plays.groupby(group_keys).epa.agg(["size", "mean", "sem", "min", "max"])

    intervals = (
        bootstrap_epa_intervals(spark, data_dir)
        .toPandas()
        .set_index(group_keys)
        .sort_index()
    )

    assert list(intervals.index) == list(exact.index)
    assert (intervals.n_plays == exact["size"]).all() and np.allclose(
        intervals.epa, exact["mean"]
    )
    assert (
        intervals.low.between(exact["min"], intervals.high)
        & (intervals.high <= exact["max"])
    ).all()
    deviations = pd.concat(
        [intervals.epa - intervals.low, intervals.high - intervals.epa], axis=1
    )
    deviations = (deviations.div(exact["sem"], axis=0) - 1.96).abs().max(axis=1)
    assert (deviations[exact["size"] >= 100] <= 0.6).mean() >= 0.9


def test_stratified_sample_has_expected_size_weights_and_mean(spark, data_dir):
    plays = query("FROM rated_sides WHERE side = 'offense' AND isfinite(epa)", data_dir)
    sample = sample_plays_per_team(spark, data_dir).toPandas()

    assert len(sample.drop_duplicates().merge(plays)) == len(sample)
    epa_by_team = plays.groupby(["season", "team"]).epa
    sample_by_team = sample.groupby(["season", "team"])
    assert (
        sample_by_team.size().to_dict() == epa_by_team.size().clip(upper=100).to_dict()
    )
    assert np.allclose(sample_by_team.weight.sum(), epa_by_team.size())
    is_close = (
        sample_by_team.epa.mean() - epa_by_team.mean()
    ).abs() <= 0.3 * epa_by_team.std(ddof=0) + 1e-12
    assert is_close.mean() >= 0.95


def test_stratified_sample_is_independent_of_row_order(spark, messy_dir, tmp_path):
    plays = pq.read_table(PLAYS.path(messy_dir))
    pq.write_table(plays.sort_by("play_id"), PLAYS.path(tmp_path))
    reordered_sample_df = sample_plays_per_team(spark, str(tmp_path), size=5)
    assert to_sorted_rows(reordered_sample_df) == to_sorted_rows(
        sample_plays_per_team(spark, messy_dir, size=5)
    )


def test_similar_passers_match_brute_force_nearest_neighbors(spark, data_dir):
    profiles = query(
        """
        SELECT passer_player_id, season, avg(epa), avg((epa > 0)::INT),
            avg(if(complete_pass = 1, 1, 0)), avg(if(sack = 1, 1, 0))
        FROM dropbacks WHERE isfinite(epa) GROUP BY ALL HAVING count(*) >= 30
        """,
        data_dir,
    ).set_index(["passer_player_id", "season"])
    profiles /= profiles.std(ddof=0)
    expected = []
    for (passer, season), features in profiles.iterrows():
        candidates = profiles.drop(passer, level=0)
        nearest = ((candidates - features) ** 2).sum(axis=1).pow(0.5).nsmallest(5)
        for rank, (neighbor_key, distance) in enumerate(nearest.items(), 1):
            expected.append((passer, season, rank, *neighbor_key, distance))

    assert expected
    assert_same_rows(to_sorted_rows(similar_passers(spark, data_dir)), expected)
