WITH points AS (
    SELECT season, prefix || if(down <= 2, 'early_downs', 'late_downs') AS chart, team,
        avg(epa) AS x, nullif(nullif(avg((epa > 0)::INT), 0), 1) AS y
    FROM chart_rows
    WHERE down BETWEEN 1 AND 4
    GROUP BY ALL
)
SELECT season, chart, team,
    row_number() OVER (PARTITION BY season, chart ORDER BY team)::INT AS position, x, y, logo, color
FROM points JOIN complete_teams USING (team)
WHERE x IS NOT NULL AND y IS NOT NULL
