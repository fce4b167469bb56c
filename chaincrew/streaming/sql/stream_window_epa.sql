SELECT game_id, posteam AS team,
    to_timestamp(floor(epoch(time_of_day) / 1200) * 1200) AS window_start, count(*) AS n_plays,
    count(*) FILTER (epa > 0) AS n_success, sum(epa) AS epa_sum
FROM rated_plays
WHERE posteam IS NOT NULL AND time_of_day IS NOT NULL
GROUP BY ALL
