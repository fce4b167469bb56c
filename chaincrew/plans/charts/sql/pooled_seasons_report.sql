SELECT side, team, count(DISTINCT season) AS n_seasons, count(*) AS n_plays, avg(epa) AS epa,
    nullif(nullif(avg((epa > 0)::INT), 0), 1) AS success_rate
FROM chart_rows
WHERE season IN (2019, 2022, 2023) AND down IN (2, 3, 4)
GROUP BY ALL
