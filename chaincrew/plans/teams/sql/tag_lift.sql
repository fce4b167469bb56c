SELECT season, posteam AS team, tag,
    count(*) FILTER (is_tagged) AS n_with, count(*) FILTER (NOT is_tagged) AS n_without,
    avg(epa) FILTER (is_tagged) AS epa_with, avg(epa) FILTER (NOT is_tagged) AS epa_without,
    sqrt(
        var_samp(epa) FILTER (is_tagged) / n_with + var_samp(epa) FILTER (NOT is_tagged) / n_without
    ) AS std_error
FROM rated_plays JOIN play_tags USING (season, game_id, play_id)
WHERE posteam IS NOT NULL AND is_tagged IS NOT NULL
GROUP BY season, posteam, tag
