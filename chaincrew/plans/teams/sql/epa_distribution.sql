WITH used AS (
    SELECT season, posteam AS team, if(pass = 1, 'dropback', 'rush') AS kind, epa
    FROM rated_plays
    WHERE isfinite(epa) AND posteam IS NOT NULL
),
boxes AS (
    SELECT season, team, kind, count(*) AS n_plays, quantile_cont(epa, 0.25) AS q1,
        quantile_cont(epa, 0.5) AS median, quantile_cont(epa, 0.75) AS q3
    FROM used
    GROUP BY ALL
),
fenced AS (
    SELECT *, epa BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_inside
    FROM used JOIN boxes USING (season, team, kind)
)
SELECT season, team, kind, n_plays, q1, median, q3, min(epa) FILTER (is_inside) AS whisker_low,
    max(epa) FILTER (is_inside) AS whisker_high, count(*) FILTER (NOT is_inside) AS n_outliers
FROM fenced
GROUP BY ALL
