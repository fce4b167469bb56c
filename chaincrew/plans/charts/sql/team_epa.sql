SELECT season, side, team, avg(epa) AS epa
FROM chart_rows
GROUP BY ALL
