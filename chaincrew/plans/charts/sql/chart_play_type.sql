WITH typed AS (
    SELECT *, 'dropback' AS label FROM chart_rows WHERE pass = 1
    UNION ALL
    SELECT *, 'rush' FROM chart_rows WHERE rush = 1
),
points AS (
    SELECT season, prefix || label AS chart, team, avg(epa) AS x,
        nullif(nullif(avg((epa > 0)::INT), 0), 1) AS y
    FROM typed
    GROUP BY ALL
)
SELECT season, chart, team,
    row_number() OVER (PARTITION BY season, chart ORDER BY team)::INT AS position, x, y, logo, color
FROM points JOIN complete_teams USING (team)
WHERE x IS NOT NULL AND y IS NOT NULL
