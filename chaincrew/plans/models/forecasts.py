"""Point-in-time forecasts of game margins and playoff probabilities."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    last,
    lit,
    signum,
    struct,
    tanh,
    when,
    zeroifnull,
)

from chaincrew.functions.aggregates import safe_divide, sum_or_zero
from chaincrew.functions.predicates import all_not_null, is_finite, is_scrimmage
from chaincrew.functions.totals import TotalsAggregator, epa_totals
from chaincrew.operators.dedupe import deduplicate_play_columns
from chaincrew.operators.joins import join_team_attributes
from chaincrew.operators.sides import DEFENSE, OFFENSE, explode_by_side, is_side
from chaincrew.plans.models.ratings import ELO_SCALE, ELO_START, elo_ratings
from chaincrew.plans.teams.possessions import team_games
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import GAMES, PLAYS, TEAMS
from chaincrew.sources.workspace import materialize

WEEK_KEY = ["season", "week"]

# Sample size, in plays, at which a team's net EPA is shrunk by half.
SHRINKAGE_PLAYS = 500
# Prior slope: net EPA converts to points at one game's worth of plays. The home-field prior is 0.
PLAYS_PER_GAME = 60.0
# The priors carry the weight of this many games between teams with a typical strength gap.
PRIOR_GAMES = 30
TYPICAL_STRENGTH_GAP = 0.1

WILD_CARDS = 3
SIMULATION_BATCH_SIZE = 1_000
ODDS_SCHEMA = "season int, week int, team string, p_division double, p_playoffs double"


def game_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's actual margin and the margin predicted from prior weeks only.

    Net EPA is a team's offensive minus defensive EPA per play, over the previous season and the
    current season to date. The forecast regresses the margin on the difference in net EPA and is
    refitted each week from running sums. It is null until at least one prior week has a result.
    """
    games = read_table(spark, data_dir, GAMES)
    net_epa = materialize(
        _compute_prior_net_epa(games, read_table(spark, data_dir, PLAYS)), "team-nets"
    )
    margin = (col("home_score").cast("long") - col("away_score")).try_cast("int")
    features = games.select(
        "game_id", *WEEK_KEY, "home_team", "away_team", margin.alias("margin")
    )
    for side in ("home", "away"):
        side_net_epa = net_epa.withColumnsRenamed(
            {name: f"{side}_{name}" for name in net_epa.columns[2:]}
        )
        features = features.join(side_net_epa, [*WEEK_KEY, f"{side}_team"], "left")
    features = features.withColumn(
        "gap", zeroifnull("home_strength") - zeroifnull("away_strength")
    )
    return features.join(
        materialize(_fit_on_prior_weeks(features), "margin-fits"), WEEK_KEY
    ).select(
        "game_id",
        *WEEK_KEY,
        "home_team",
        "away_team",
        "home_net",
        "away_net",
        "margin",
        (col("home_field") + col("slope") * col("gap")).alias("predicted_margin"),
    )


def playoff_odds(
    spark: SparkSession, data_dir: str, simulations: int = 10_000, seed: int = 0
) -> DataFrame:
    """Estimate each team's expected wins and division and playoff probabilities after each week.

    Remaining regular-season games are simulated from that week's Elo ratings, ``simulations`` times
    per week. Spark pre-aggregates games by matchup, so the simulation cost does not grow with the
    number of games. By default, each probability has a standard error of at most 0.005. Teams
    without a conference or division get null probabilities.
    """

    def simulate_week(key: tuple, matchups: pd.DataFrame) -> pd.DataFrame:
        rng = np.random.default_rng([seed, *(int(part) % 2**32 for part in key)])
        return _simulate_playoff_odds(matchups, simulations, rng).assign(
            **dict(zip(WEEK_KEY, key))
        )

    teams = read_table(spark, data_dir, TEAMS)
    matchups = _build_weekly_matchups(spark, data_dir)
    matchups = join_team_attributes(
        matchups, teams, "left", conf="team_conf", division="team_division"
    )
    matchups = materialize(matchups, "open-games")
    probabilities = (
        matchups.where(all_not_null("conf", "division"))
        .repartition(spark.sparkContext.defaultParallelism, *WEEK_KEY)
        .groupBy(*WEEK_KEY)
        .applyInPandas(simulate_week, ODDS_SCHEMA)
    )
    win_totals = matchups.groupBy(*WEEK_KEY, "team").agg(
        F.sum("wins").alias("wins"),
        F.sum("n_open").alias("n_open"),
        F.sum(col("wins") + col("n_open") * col("p_win")).alias("expected_wins"),
    )
    return win_totals.join(probabilities, [*WEEK_KEY, "team"], "left")


def _compute_prior_net_epa(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Compute pregame ``net`` EPA per team and week; ``strength`` is its shrunk, bounded value."""
    is_valid_play = is_scrimmage() & is_finite("epa")
    weekly_totals = (
        explode_by_side(
            deduplicate_play_columns(
                plays, is_valid_play, "week", "posteam", "defteam", "epa"
            )
        )
        .groupBy(struct(*WEEK_KEY).alias("played"), "side", "team")
        .agg(*epa_totals())
        .withColumn("season", explode(array("played.season", col("played.season") + 1)))
    )
    net_epa = (
        TotalsAggregator(is_side(OFFENSE)).mean_epa
        - TotalsAggregator(is_side(DEFENSE)).mean_epa
    )
    strength = (
        net_epa
        * TotalsAggregator().n_plays
        / (TotalsAggregator().n_plays + SHRINKAGE_PLAYS)
    )
    return (
        team_games(games)
        .select(*WEEK_KEY, "team")
        .distinct()
        .join(weekly_totals, ["season", "team"])
        .where(col("played") < struct(*WEEK_KEY))
        .groupBy(*WEEK_KEY, "team")
        .agg(net_epa.alias("net"), tanh(strength).alias("strength"))
    )


def _fit_on_prior_weeks(games: DataFrame) -> DataFrame:
    """Fit ``home_field`` and ``slope`` for each week on all prior weeks.

    The unpartitioned window is safe because it holds only one row per week.
    """
    gap = col("gap")
    residual = col("margin") - PLAYS_PER_GAME * col("gap")
    terms = {
        "n": lit(1),
        "x": gap,
        "xx": gap * gap,
        "y": residual,
        "xy": gap * residual,
    }
    weekly_sums = games.groupBy(*WEEK_KEY).agg(
        *(
            F.sum(when(all_not_null("margin"), term)).alias(name)
            for name, term in terms.items()
        )
    )
    prior_weeks_window = Window.orderBy(*WEEK_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    n, x, xx, y, xy = (F.sum(name).over(prior_weeks_window) for name in terms)
    n = n + PRIOR_GAMES
    xx = xx + PRIOR_GAMES * TYPICAL_STRENGTH_GAP**2
    return weekly_sums.select(
        *WEEK_KEY,
        safe_divide(xx * y - x * xy, n * xx - x * x).alias("home_field"),
        (PLAYS_PER_GAME + safe_divide(n * xy - x * y, n * xx - x * x)).alias("slope"),
    )


def _build_weekly_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``wins``, remaining games (``n_open``) and ``p_win`` per matchup after each week."""
    games = read_table(spark, data_dir, GAMES).where(col("game_type") == "REG")
    win_value = (1 + signum(col("points").cast("long") - col("points_allowed"))) / 2
    schedule = materialize(
        team_games(games)
        .where(col("team") != col("opponent"))
        .groupBy(*WEEK_KEY, "team", "opponent")
        .agg(F.count("*"), F.count(win_value), F.sum(win_value))
        .toDF("season", "played", "team", "opponent", "n_games", "n_scored", "wins"),
        "schedule",
    )

    def sum_through_week(count: str) -> Column:
        return sum_or_zero(when(col("played") <= col("week"), col(count)))

    weeks = schedule.select("season", col("played").alias("week")).distinct()
    matchups = (
        schedule.join(weeks, "season")
        .groupBy(*WEEK_KEY, "team", "opponent")
        .agg(
            F.sum("n_games").alias("n_games"),
            (F.sum("n_games") - sum_through_week("n_scored")).alias("n_open"),
            sum_through_week("wins").alias("wins"),
        )
    )
    latest_rating = last("rating_after", True).over(
        Window.partitionBy("team").orderBy(*WEEK_KEY)
    )
    ratings = materialize(
        weeks.join(schedule.select("season", "team").distinct(), "season")
        .join(elo_ratings(spark, data_dir), [*WEEK_KEY, "team"], "full")
        .select(
            *WEEK_KEY, "team", coalesce(latest_rating, lit(ELO_START)).alias("rating")
        ),
        "ratings",
    )
    rating_diff = col("opponent_rating") - col("rating")
    return (
        matchups.join(ratings, [*WEEK_KEY, "team"])
        .join(
            ratings.toDF(*WEEK_KEY, "opponent", "opponent_rating"),
            [*WEEK_KEY, "opponent"],
        )
        .withColumn("p_win", 1 / (1 + F.pow(10.0, rating_diff / ELO_SCALE)))
    )


def _simulate_playoff_odds(
    matchups: pd.DataFrame, simulations: int, rng: np.random.Generator
) -> pd.DataFrame:
    """Run a Monte Carlo simulation of the games remaining after a given week.

    A matchup between two ranked teams appears twice in the input but is sampled only once.
    """
    matchups = matchups.sort_values(["team", "opponent"])
    teams = (
        matchups.groupby(["team", "conf", "division"])[["wins", "n_games"]]
        .sum()
        .reset_index()
    )
    team_idx, opponent_idx = map(
        pd.Index(teams["team"]).get_indexer, (matchups["team"], matchups["opponent"])
    )
    is_sampled = (team_idx > opponent_idx) & (matchups["n_open"] > 0).to_numpy()
    n_remaining, p_win = (
        matchups[name].to_numpy()[is_sampled] for name in ("n_open", "p_win")
    )
    # The extra all-zero row discards wins by unranked opponents, whose index is -1.
    one_hot = np.eye(len(teams) + 1, len(teams))
    division_titles, playoff_berths = np.zeros((2, len(teams)))
    for offset in range(0, simulations, SIMULATION_BATCH_SIZE):
        matchup_wins = rng.binomial(
            n_remaining,
            p_win,
            (min(SIMULATION_BATCH_SIZE, simulations - offset), len(p_win)),
        )
        team_wins = (
            matchup_wins @ one_hot[team_idx[is_sampled]]
            + (n_remaining - matchup_wins) @ one_hot[opponent_idx[is_sampled]]
        )
        win_rates = (teams["wins"].to_numpy() + team_wins) / teams["n_games"].to_numpy()
        rank_scores = 1 + np.lexsort((rng.random(win_rates.shape), win_rates)).argsort(
            axis=1
        )
        is_division_winner = _is_in_top_n(rank_scores, teams["division"], 1)
        is_wild_card = _is_in_top_n(
            rank_scores * ~is_division_winner, teams["conf"], WILD_CARDS
        )
        division_titles += is_division_winner.sum(axis=0)
        playoff_berths += (is_division_winner | is_wild_card).sum(axis=0)
    return teams[["team"]].assign(
        p_division=division_titles / simulations,
        p_playoffs=playoff_berths / simulations,
    )


def _is_in_top_n(scores: np.ndarray, groups: pd.Series, count: int) -> np.ndarray:
    mask = np.zeros(scores.shape, bool)
    for group_idx in groups.groupby(groups).indices.values():
        cutoff = np.sort(scores[:, group_idx], axis=1)[:, -count:][:, :1]
        mask[:, group_idx] = scores[:, group_idx] >= cutoff
    return mask
