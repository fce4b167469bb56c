"""Check ratings and the drive Markov chain against play- and game-level reference calculations."""

import numpy as np
import pandas as pd

from chaincrew.plans.models.drive_chain import drive_touchdown_chain
from tests.comparing import query


def fit_ridge(
    design_matrix: pd.DataFrame, targets: pd.Series, penalty: float
) -> pd.Series:
    x = design_matrix.to_numpy(dtype=float)
    normal_matrix = x.T @ x + penalty * np.eye(x.shape[1])
    return pd.Series(
        np.linalg.solve(normal_matrix, x.T @ (targets - targets.mean())),
        design_matrix.columns,
    )


def test_drive_markov_chain_satisfies_first_step_equations(spark, data_dir):
    state_columns = ["down", "distance", "zone"]
    plays = query(
        """
        SELECT *, least(ydstogo, 15) AS distance, yardline_100 // 5 AS zone
        FROM distinct_plays
        WHERE drive NOT NULL AND posteam NOT NULL AND down BETWEEN 1 AND 4 AND ydstogo >= 1
            AND yardline_100 BETWEEN 1 AND 99
        ORDER BY play_id
        """,
        data_dir,
    )

    actual = (
        drive_touchdown_chain(spark, data_dir)
        .toPandas()
        .set_index(state_columns)
        .sort_index()
    )

    drives = plays.join(actual, on=state_columns).groupby(
        ["game_id", "drive", "posteam"]
    )
    lookahead_by_state = plays.assign(
        p_touchdown=drives.p_touchdown.shift(-1).fillna(
            (plays.touchdown == 1).astype(float)
        ),
        plays_left=1 + drives.plays_left.shift(-1).fillna(0),
    ).groupby(state_columns)
    assert actual.n_plays.to_dict() == lookahead_by_state.size().to_dict()
    metrics = ["p_touchdown", "plays_left"]
    assert np.allclose(
        actual[metrics], lookahead_by_state[metrics].mean(), rtol=0, atol=1e-10
    )
