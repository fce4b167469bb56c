"""Test the skew-resistant operators against naive, single-task reference implementations."""

import math
import re
from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    lag,
    lit,
    percentile,
    rank,
    row_number,
    spark_partition_id,
    xxhash64,
)

from chaincrew.operators.bootstrap import bootstrap_mean
from chaincrew.operators.dedupe import BLOCK_COLUMN, PLAY_ID_BLOCK_BITS
from chaincrew.operators.neighbors import nearest_neighbors
from chaincrew.operators.ordered import OrderedGroups, lag_over_window
from chaincrew.operators.partners import find_top_partners
from chaincrew.operators.quantiles import SortedValues
from chaincrew.operators.skew import salted_join
from chaincrew.operators.top import top_n_distinct
from tests.comparing import assert_same_rows, to_sorted_rows


@pytest.fixture
def frame(spark_at_scale):
    """Return a factory that builds a DataFrame from lists of column values."""
    return lambda **columns: spark_at_scale.createDataFrame(pa.table(columns))


@pytest.fixture
def skewed(frame) -> DataFrame:
    """Return a skewed DataFrame that includes a hot key, a null key and a single-row key."""
    rng, block_size = Random(0), 2**PLAY_ID_BLOCK_BITS
    keys = ["hot"] * 400 + [None] * 150 + ["cold"] * 9 + ["alone"]
    return frame(
        key=keys,
        play_id=rng.sample(range(-64 * block_size, 64 * block_size), len(keys)),
        value=[rng.randint(-20, 20) / 4 for _ in keys],
    )


@pytest.mark.parametrize("cut", ["by range", "by play id", "backwards"])
def test_blocked_windows_match_native_windows(skewed, cut):
    if cut == "by range":
        groups = OrderedGroups.by_range(skewed, ["key"], ["play_id"])
    else:
        groups = OrderedGroups.by_play_id(skewed, ["key"], backwards=cut == "backwards")
    key_window = Window.partitionBy("key").orderBy(*groups.order)
    lookback_fns = {
        "before": lag_over_window("value", 2),
        "moving": lambda window: avg("value").over(window.rowsBetween(-5, 0)),
    }

    blocked = groups.running_sums(so_far=col("value")).looking_back(5, **lookback_fns)

    expected = skewed.withColumn("so_far", F.sum("value").over(key_window))
    expected = expected.withColumns(
        {name: window_fn(key_window) for name, window_fn in lookback_fns.items()}
    )
    assert_same_rows(to_sorted_rows(blocked.rows), to_sorted_rows(expected))
    assert (
        groups.blocks.groupBy("key", BLOCK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_sparse_play_ids_do_not_create_one_block_per_id(skewed, backwards):
    sparse = skewed.withColumn("play_id", col("play_id") * 2**PLAY_ID_BLOCK_BITS)
    groups = OrderedGroups.by_play_id(sparse.union(sparse), ["key"], backwards)
    key_window = Window.partitionBy("key").orderBy(
        desc("play_id") if backwards else "play_id"
    )

    blocked = groups.running_sums(so_far=col("value")).looking_back(
        1, before=lag_over_window("value")
    )

    expected = sparse.select(
        "*", F.sum("value").over(key_window), lag("value").over(key_window)
    )
    assert_same_rows(to_sorted_rows(blocked.rows), to_sorted_rows(expected))
    assert (
        1
        < groups.blocks.filter("key = 'hot'").select(BLOCK_COLUMN).distinct().count()
        <= 4
    )


def test_blocked_rank_assigns_equal_rank_to_ties(skewed):
    ranked = (
        OrderedGroups.by_range(skewed, ["key"], [desc("value")]).ranked("rank").rows
    )
    expected_rank = rank().over(Window.partitionBy("key").orderBy(desc("value")))
    assert to_sorted_rows(ranked) == to_sorted_rows(
        skewed.withColumn("rank", expected_rank)
    )


def test_blocked_windows_are_correct_after_task_retries(skewed):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 10)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch.slice(10)

    flaky_df = skewed.mapInArrow(fail_on_first_attempt, skewed.schema)
    numbered = (
        OrderedGroups.by_range(flaky_df, ["key"], ["play_id"])
        .running_sums(n=lit(1))
        .rows
    )
    expected_row_number = row_number().over(
        Window.partitionBy("key").orderBy("play_id")
    )
    assert to_sorted_rows(numbered) == to_sorted_rows(
        skewed.withColumn("n", expected_row_number)
    )


def test_quantiles_are_exact(skewed):
    quantiles = {"least": 0.0, "third": 1 / 3, "median": 0.5, "greatest": 1.0}
    values = SortedValues.of(skewed, ["key"], "value")
    actual = values.summarize(
        **{name: values.quantile(q) for name, q in quantiles.items()}
    )
    expected = skewed.dropna().groupBy("key")
    expected = expected.agg(*(percentile("value", q) for q in quantiles.values()))
    assert_same_rows(to_sorted_rows(actual), to_sorted_rows(expected))


def test_top_n_distinct_ignores_duplicates_of_top_row(frame):
    ids = [*range(200), *[199] * 300]
    df = frame(group=[n >= 2 for n in ids], id=ids, score=[n // 2 for n in ids])
    top = top_n_distinct(df, ["group"], ["id"], col("score"), limit=3)
    assert to_sorted_rows(top, "group", "position", "id") == [
        (False, 1, 0),
        (False, 2, 1),
        (True, 1, 198),
        (True, 2, 199),
        (True, 3, 196),
    ]


@pytest.mark.parametrize("how", ["left", "full"])
def test_salted_join_matches_native_join(frame, how):
    counts = {"both": (30, 20), "left": (60, 1), "right": (2, 60), None: (40, 40)}
    counts |= {
        "left only": (50, 0),
        "right only": (0, 50),
        "cold": (1, 1),
        "lonely": (1, 0),
    }
    left_keys = [key for key, (n, _) in counts.items() for _ in range(n)]
    right_keys = [key for key, (_, n) in counts.items() for _ in range(n)]
    left = frame(key=left_keys, a=[n % 3 for n in range(len(left_keys))])
    right = frame(key=right_keys, b=list(range(len(right_keys))))

    salted = salted_join(left, right, ["key"], how, rows_per_part=2)

    assert to_sorted_rows(salted) == to_sorted_rows(left.join(right, "key", how))
    assert (
        salted.filter("key = 'right'").select(spark_partition_id()).distinct().count()
        > 1
    )


@pytest.mark.parametrize("rows_per_part", [20, 1000])
def test_grouped_salted_join_matches_native_join_and_splits_only_hot_groups(
    frame, rows_per_part
):
    shared_keys = [("cold", n) for n in range(5)] + [("wide", n) for n in range(99)]
    shared_keys += (
        [("deep", 1)] * 50 + [(None, n) for n in range(50)] + [("cold", None)]
    )
    games, plays = zip(*shared_keys, ("deep", 2), ("lonely", 1))
    left = frame(game=games, play=plays, a=list(range(len(games))))
    games, plays = zip(*shared_keys, ("wide", -1), ("unused", 1))
    right = frame(game=games, play=plays, b=list(range(len(games))))
    join_keys = ["game", "play"]

    joined = salted_join(left, right, join_keys, "left", rows_per_part, group=["game"])

    assert to_sorted_rows(joined) == to_sorted_rows(left.join(right, join_keys, "left"))
    game_partitions = set(to_sorted_rows(joined.select("game", spark_partition_id())))
    split_games = {
        game
        for game, n_partitions in Counter(game for game, _ in game_partitions).items()
        if n_partitions > 1
    }
    assert split_games == ({"wide", "deep", None} if rows_per_part == 20 else set())


@pytest.mark.parametrize("crowd_size", [5, 1000])
def test_top_partners_are_exact_regardless_of_large_set_threshold(frame, crowd_size):
    rng = Random(0)
    player_ids = [f"p{n:02}" for n in range(60)]
    member_sets = [rng.sample(player_ids[20:], rng.randint(0, 4)) for _ in range(25)]
    member_sets += [
        player_ids[:45],
        player_ids[:45],
        player_ids[10:],
        rng.sample(player_ids, 20),
    ]
    values = [float(n) for n in range(len(member_sets))]
    values_by_pair = defaultdict(lambda: defaultdict(list))
    for members, value in zip(member_sets, values):
        for member, partner in permutations(members, 2):
            values_by_pair[member][partner].append(value)
    expected = []
    for member, partners in values_by_pair.items():
        ranked_partners = sorted(
            partners.items(), key=lambda pair: (-len(pair[1]), pair[0])
        )
        for position, (partner, pair_values) in enumerate(ranked_partners[:3], 1):
            expected.append(
                (member, partner, position, len(pair_values), sum(pair_values))
            )

    df = frame(group=[1] * len(member_sets), members=member_sets, value=values)
    actual = find_top_partners(df, ["group"], limit=3, crowd_size=crowd_size)

    assert_same_rows(
        to_sorted_rows(actual, "member", "partner", "position", "count", "total"),
        expected,
    )


def generate_point_clouds() -> dict[str, np.ndarray]:
    normal = np.random.default_rng(0).normal
    dense_cluster = 3 + normal(size=(150, 4)) * 1e-9
    duplicates = np.ones((300, 4))
    return {
        "mixed": np.vstack(
            [normal(size=(500, 4)), dense_cluster, duplicates, [[500, 0, 0, -500]]]
        ),
        "lattice": np.array(list(np.ndindex(4, 4, 4, 4)), dtype=float),
        "fewer than wanted": normal(size=(5, 4)),
        "all equal": np.zeros((30, 4)),
    }


@pytest.mark.parametrize("cloud", generate_point_clouds())
def test_nearest_neighbors_are_exact(frame, cloud):
    coords = generate_point_clouds()[cloud]
    owners = np.arange(len(coords)) // 3
    distances = np.linalg.norm(coords[:, None] - coords[None], axis=2)
    points = frame(owner=owners, item=np.arange(len(coords)), at=coords.tolist())

    actual = nearest_neighbors(points, dimensions=4, limit=5).collect()

    expected = [
        (item, position, float(distance))
        for item, owner in enumerate(owners)
        for position, distance in enumerate(
            sorted(distances[item, owners != owner])[:5], 1
        )
    ]
    assert_same_rows(
        [(row.item, row.position, row.distance) for row in actual], expected
    )
    assert len({(row.item, row.other_item) for row in actual}) == len(actual)
    for row in actual:
        assert row.owner != row.other_owner
        assert math.isclose(row.distance, distances[row.item, row.other_item])


def test_bootstrap_does_not_depend_on_partitioning(skewed):
    def compute_intervals(df: DataFrame) -> list[tuple]:
        return to_sorted_rows(
            bootstrap_mean(df.dropna(), ["key"], "value", xxhash64("play_id"))
        )

    single_partition_result = compute_intervals(skewed.coalesce(1))
    assert compute_intervals(skewed.repartition(4)) == single_partition_result
    key, count, mean, low, high = single_partition_result[0]
    assert (key, count, low, high) == ("alone", 1, mean, mean)
