WITH sided AS (
    SELECT *, CASE side WHEN 'offense' THEN posteam ELSE defteam END AS team FROM all_plays, sides
),
tagged AS (
    SELECT season, prefix, tag, team, avg(epa) AS x, avg((epa > 0)::INT) AS y, count(epa) AS n
    FROM sided JOIN look_tags USING (season, game_id, play_id)
    WHERE is_tagged AND tag <> 'play_action'
    GROUP BY ALL
),
volume AS (
    SELECT season, prefix, team, count(*) AS n_scrimmage
    FROM sided LEFT JOIN looks USING (season, game_id, play_id)
    WHERE pass = 1 OR rush = 1
    GROUP BY ALL
)
SELECT season, prefix || tag AS chart, team,
    row_number() OVER (PARTITION BY season, prefix, tag ORDER BY team)::INT AS position,
    x, y, n / n_scrimmage AS r, color AS primary_color, team_color2 AS secondary_color
FROM tagged JOIN volume USING (season, prefix, team) JOIN complete_teams USING (team)
WHERE y > 0 AND y < 1 AND team_color2 IS NOT NULL
