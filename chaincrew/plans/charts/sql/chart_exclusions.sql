WITH candidates AS (
    SELECT season, prefix || tag AS chart, team,
        count(*) FILTER (is_tagged AND epa > 0) AS n_success,
        count(*) FILTER (is_tagged AND epa <= 0) AS n_failure,
        count(*) FILTER (pass = 1 OR rush = 1) AS n_scrimmage
    FROM (SELECT * FROM distinct_sides, tag_names WHERE tag <> 'play_action')
    LEFT JOIN play_tags USING (season, game_id, play_id, tag)
    GROUP BY ALL
)
SELECT season, chart, team,
    CASE
        WHEN team_abbr IS NULL THEN 'unknown_team'
        WHEN team_name || team_logo_espn || team_color || team_color2 IS NULL THEN 'incomplete_team'
        WHEN n_success + n_failure = 0 THEN 'no_tagged_epa'
        WHEN n_success = 0 THEN 'no_success'
        WHEN n_failure = 0 THEN 'no_failure'
        WHEN n_scrimmage = 0 THEN 'no_scrimmage'
    END AS reason
FROM candidates LEFT JOIN teams ON team = team_abbr
WHERE reason IS NOT NULL
