WITH units AS (
    SELECT season, side, team, count(*) AS n_plays, sum(epa) AS epa_sum
    FROM rated_sides SEMI JOIN on_field USING (season, old_game_id, play_id, side)
    GROUP BY ALL
),
players AS (
    SELECT season, side, team, player_id, count(*) AS n_on, sum(epa) AS sum_on
    FROM rated_sides JOIN on_field USING (season, old_game_id, play_id, side)
    GROUP BY ALL
)
SELECT season, side, team, player_id, n_on, n_plays - n_on AS n_off, sum_on / n_on AS epa_on,
    (epa_sum - sum_on) / nullif(n_off, 0) AS epa_off
FROM players JOIN units USING (season, side, team)
