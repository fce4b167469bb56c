WITH passes AS (
    SELECT season, passer_player_id, passer_player_name AS name, posteam AS team, pass, epa,
        is_play_action
    FROM all_plays LEFT JOIN looks USING (season, game_id, play_id, week)
    WHERE passer_player_id IS NOT NULL AND passer_player_name IS NOT NULL
),
passers AS (
    SELECT season, passer_player_id, name, (count(*) FILTER (pass = 1))::DOUBLE AS r,
        nullif(nullif(avg((epa > 0)::INT) FILTER (is_play_action), 0), 1) AS y
    FROM passes
    GROUP BY ALL
),
per_team AS (
    SELECT season, passer_player_id, name, team, avg(epa) AS x
    FROM passes
    WHERE is_play_action AND team IS NOT NULL
    GROUP BY ALL
)
SELECT season, passer_player_id, name, team,
    row_number() OVER (
        PARTITION BY season ORDER BY x DESC NULLS LAST, passer_player_id, team NULLS LAST, name
    )::INT AS position,
    x, y, r, team_color AS primary_color, team_color2 AS secondary_color
FROM passers
LEFT JOIN per_team USING (season, passer_player_id, name)
LEFT JOIN teams ON team = team_abbr
WHERE r > 90
