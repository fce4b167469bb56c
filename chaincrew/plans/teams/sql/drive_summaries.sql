SELECT game_id, drive, posteam AS team, first_value(yardline_100) OVER whole AS start_yardline,
    first_value(game_seconds_remaining) OVER whole - game_seconds_remaining AS seconds,
    count(*) OVER whole AS n_plays, coalesce(sum(yards_gained) OVER whole, 0)::BIGINT AS yards,
    coalesce(sum(epa) OVER whole, 0) AS epa_sum,
    CASE
        WHEN touchdown = 1 THEN 'touchdown'
        WHEN interception = 1 OR fumble_lost = 1 THEN 'turnover'
        WHEN field_goal_result = 'made' THEN 'field_goal'
        WHEN field_goal_result IS NOT NULL THEN 'missed_field_goal'
        WHEN play_type = 'punt' THEN 'punt'
        WHEN down = 4 THEN 'downs'
        ELSE 'other'
    END AS outcome
FROM distinct_plays
WHERE drive IS NOT NULL AND posteam IS NOT NULL AND down IS NOT NULL
WINDOW whole AS (PARTITION BY game_id, drive, posteam ORDER BY play_id)
QUALIFY lead(play_id) OVER whole IS NULL
