WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY play_id) AS n FROM distinct_plays
),
gaps AS (
    SELECT p.season, p.posteam AS team,
        (epoch_us(p.time_of_day) - epoch_us(b.time_of_day)) / 1e6 AS seconds,
        EXISTS (
            FROM looks AS l
            WHERE l.season = p.season AND l.game_id = p.game_id AND l.play_id = p.play_id
                AND l.is_no_huddle
        ) AS is_no_huddle
    FROM numbered AS p JOIN numbered AS b ON b.game_id = p.game_id AND b.n = p.n - 1
    WHERE (p.pass = 1 OR p.rush = 1) AND (b.pass = 1 OR b.rush = 1)
        AND p.posteam = b.posteam AND p.drive = b.drive
)
SELECT season, team, is_no_huddle, count(*) AS n_gaps, avg(seconds) AS mean_seconds,
    median(seconds) AS median_seconds
FROM gaps
WHERE seconds > 0 AND seconds <= 120
GROUP BY ALL
