WITH carries AS (
    SELECT season, game_id, play_id, rusher_player_id, yards_gained, epa,
        CASE WHEN ydstogo <= 3 THEN 'short' WHEN ydstogo <= 6 THEN 'medium'
            WHEN ydstogo > 6 THEN 'long' END AS distance,
        max(defenders_in_box) AS box
    FROM distinct_plays LEFT JOIN participation USING (season, old_game_id, play_id)
    WHERE rush = 1 AND rusher_player_id IS NOT NULL AND yards_gained IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, avg(yards_gained) OVER (PARTITION BY season, distance, box) AS expected FROM carries
)
SELECT season, rusher_player_id, count(*) AS carries, sum(yards_gained)::BIGINT AS yards,
    sum(yards_gained - expected) AS yards_over_expected, avg((box >= 8)::INT) AS stacked_box_rate,
    avg(epa) AS epa, avg((epa > 0)::INT) AS success_rate
FROM compared
GROUP BY ALL
