WITH successes AS (
    SELECT season, side, team, count(*) AS positive_plays
    FROM chart_rows
    WHERE epa > 0
    GROUP BY ALL
),
failures AS (
    SELECT season, side, team, count(*) AS negative_plays
    FROM chart_rows
    WHERE epa <= 0
    GROUP BY ALL
)
SELECT *, positive_plays / (positive_plays + negative_plays) AS success_rate
FROM successes FULL JOIN failures USING (season, side, team)
