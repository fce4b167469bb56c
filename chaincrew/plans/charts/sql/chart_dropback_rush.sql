WITH points AS (
    SELECT season, prefix || 'dropback_rush' AS chart, team,
        avg(epa) FILTER (pass = 1) AS x, avg(epa) FILTER (rush = 1) AS y
    FROM chart_rows
    GROUP BY ALL
)
SELECT season, chart, team,
    row_number() OVER (PARTITION BY season, chart ORDER BY team)::INT AS position, x, y, logo, color
FROM points JOIN complete_teams USING (team)
WHERE x IS NOT NULL AND y IS NOT NULL
