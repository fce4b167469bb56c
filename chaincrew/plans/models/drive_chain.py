"""Model drives as an absorbing Markov chain over down, distance and field position."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, floor, least, lit

from chaincrew.functions.predicates import (
    all_not_null,
    has_legal_down,
    is_in_field,
    is_flag_set,
)
from chaincrew.operators.ordered import OrderedGroups, lag_over_window
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import PLAYS

MAX_DISTANCE = 15
ZONE_YARDS = 5

SOLUTION_SCHEMA = "state int, n_plays bigint, p_touchdown double, plays_left double"


def drive_touchdown_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's touchdown probability and expected number of remaining plays.

    Spark counts the state transitions. There are at most 4 x 15 x 20 states regardless of the
    number of plays, so the resulting linear system is solved exactly in a single task.
    """

    def solve_chain(transitions: pd.DataFrame) -> pd.DataFrame:
        source_idx, states = pd.factorize(transitions["state"])
        target_idx = states.get_indexer(transitions["next_state"])
        has_next_state = target_idx >= 0
        n_plays = np.bincount(source_idx, transitions["n_plays"])
        touchdowns = np.bincount(
            source_idx, transitions["n_touchdowns"].where(~has_next_state, 0)
        )
        coefficients = np.diag(n_plays)
        coefficients[
            source_idx[has_next_state], target_idx[has_next_state]
        ] -= transitions["n_plays"][has_next_state]
        p_touchdown, plays_left = np.linalg.solve(
            coefficients, np.stack([touchdowns, n_plays], 1)
        ).T
        return pd.DataFrame(
            {
                "state": states,
                "n_plays": n_plays.astype(np.int64),
                "p_touchdown": p_touchdown.clip(0, 1),
                "plays_left": plays_left,
            }
        )

    is_valid_play = (
        all_not_null("drive", "posteam")
        & has_legal_down()
        & (col("ydstogo") >= 1)
        & is_in_field()
    )
    drive_key = ["game_id", "drive", "posteam"]
    plays = read_table(spark, data_dir, PLAYS).where(is_valid_play)
    play_states = plays.select(
        *drive_key, "play_id", "touchdown", _encode_state().alias("state")
    )
    drives = OrderedGroups.by_play_id(play_states, drive_key, backwards=True)
    return (
        drives.looking_back(1, next_state=lag_over_window("state"))
        .rows.groupBy("state", "next_state")
        .agg(
            count("*").alias("n_plays"),
            count_if(is_flag_set("touchdown")).alias("n_touchdowns"),
        )
        .groupBy()
        .applyInPandas(solve_chain, SOLUTION_SCHEMA)
        .select(*_decode_state(col("state")), "n_plays", "p_touchdown", "plays_left")
    )


def _encode_state() -> Column:
    """Encode down, distance and zone as two decimal digits each: 3rd and 7 in zone 12 is 30712."""
    distance = least("ydstogo", lit(MAX_DISTANCE))
    zone = floor(col("yardline_100") / ZONE_YARDS)
    return (col("down") * 10_000 + distance * 100 + zone).cast("int")


def _decode_state(state: Column) -> list[Column]:
    divisors = {"down": 10_000, "distance": 100, "zone": 1}
    return [
        (floor(state / divisor) % 100).cast("int").alias(name)
        for name, divisor in divisors.items()
    ]
