WITH marked AS (
    SELECT game_id, play_id, total_home_score, total_away_score,
        EXISTS (
            FROM participation AS s
            WHERE s.season = p.season AND s.old_game_id = p.old_game_id AND s.play_id = p.play_id
        ) AS has_participation,
        (
            SELECT bool_or(l.week IS NOT DISTINCT FROM p.week)
            FROM looks AS l
            WHERE l.season = p.season AND l.game_id = p.game_id AND l.play_id = p.play_id
        ) AS has_right_week
    FROM distinct_plays AS p
),
loaded AS (
    SELECT game_id, count(*) AS n_plays,
        count(*) FILTER (has_participation) AS n_with_participation,
        count(has_right_week) AS n_charted, count(*) FILTER (NOT has_right_week) AS n_wrong_week,
        last(total_home_score ORDER BY play_id) AS last_home,
        last(total_away_score ORDER BY play_id) AS last_away
    FROM marked
    GROUP BY ALL
)
SELECT game_id,
    CASE
        WHEN games.game_id IS NULL THEN 'unscheduled'
        WHEN loaded.game_id IS NULL THEN 'no_plays'
        WHEN home_score IS NULL OR away_score IS NULL THEN 'no_result'
        WHEN last_home = home_score AND last_away = away_score THEN 'ok'
        ELSE 'score_differs'
    END AS status,
    coalesce(n_plays, 0) AS n_plays, coalesce(n_with_participation, 0) AS n_with_participation,
    coalesce(n_charted, 0) AS n_charted, coalesce(n_wrong_week, 0) AS n_wrong_week
FROM games FULL JOIN loaded USING (game_id)
