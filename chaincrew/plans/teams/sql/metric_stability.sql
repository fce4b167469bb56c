WITH figures AS (
    UNPIVOT (
        SELECT season, side, team, avg(epa) AS epa, avg(epa) FILTER (pass = 1) AS dropback_epa,
            avg(epa) FILTER (rush = 1) AS rush_epa, avg((epa > 0)::INT) AS success_rate,
            avg(if(pass = 1, 1, 0)) AS pass_rate
        FROM rated_sides
        GROUP BY ALL
    ) ON COLUMNS(* EXCLUDE (season, side, team)) INTO NAME metric VALUE figure
)
SELECT side, metric, count(*) AS n_pairs,
    CASE WHEN count(*) >= 3 AND count(DISTINCT a.figure) > 1 AND count(DISTINCT b.figure) > 1
        THEN corr(a.figure, b.figure) END AS correlation
FROM figures AS a JOIN figures AS b USING (side, team, metric)
WHERE b.season = a.season + 1
GROUP BY ALL
