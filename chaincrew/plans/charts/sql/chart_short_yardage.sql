WITH short AS (
    SELECT *,
        row_number() OVER (PARTITION BY season, side, team, game_id, series ORDER BY play_id) AS n
    FROM chart_rows
    WHERE ydstogo <= 3
),
points AS (
    SELECT season, prefix || 'short' AS chart, team, avg(epa) AS x,
        avg(series_success) FILTER (n = 1) AS y
    FROM short
    GROUP BY ALL
)
SELECT season, chart, team,
    row_number() OVER (PARTITION BY season, chart ORDER BY team)::INT AS position, x, y, logo, color
FROM points JOIN complete_teams USING (team)
WHERE x IS NOT NULL AND y IS NOT NULL
