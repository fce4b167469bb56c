WITH verdicts AS (
    SELECT DISTINCT * FROM look_tags WHERE is_tagged IS NOT NULL
),
per_play AS (
    SELECT season, tag, avg(a.is_tagged::INT) AS rate, avg((a.is_tagged = b.is_tagged)::INT) AS same
    FROM verdicts AS a JOIN verdicts AS b USING (season, game_id, play_id, tag)
    WHERE a.charting_id <> b.charting_id
    GROUP BY season, game_id, play_id, tag
)
SELECT season, tag, count(*) AS n_plays, avg(rate) AS tag_rate, avg(same) AS agreement,
    1 - (1 - agreement) / nullif(2 * tag_rate * (1 - tag_rate), 0) AS kappa
FROM per_play
GROUP BY season, tag
