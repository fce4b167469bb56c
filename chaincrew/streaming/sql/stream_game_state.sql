WITH margins AS (
    SELECT game_id, total_home_score - total_away_score AS margin,
        lag(margin) OVER (PARTITION BY game_id ORDER BY play_id) AS margin_before
    FROM distinct_plays
    WHERE total_home_score <> total_away_score
),
leads AS (
    SELECT game_id, count(*) FILTER (sign(margin) <> sign(margin_before)) AS changes,
        max(abs(margin)) AS largest
    FROM margins
    GROUP BY ALL
)
SELECT game_id, count(*) OVER game AS n_plays, play_id AS last_play_id, qtr,
    game_seconds_remaining, total_home_score, total_away_score,
    coalesce(changes, 0)::INT AS lead_changes, coalesce(largest, 0) AS largest_lead
FROM distinct_plays LEFT JOIN leads USING (game_id)
WINDOW game AS (PARTITION BY game_id)
QUALIFY play_id = max(play_id) OVER game
