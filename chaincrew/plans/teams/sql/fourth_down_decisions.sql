WITH decisions AS (
    SELECT *, play_type IN ('pass', 'run') AS goes,
        avg((play_type IN ('pass', 'run'))::INT) OVER (
            PARTITION BY season, least(ydstogo, 10), yardline_100 // 10
        ) AS league_rate
    FROM distinct_plays
    WHERE down = 4 AND posteam IS NOT NULL AND ydstogo >= 1 AND yardline_100 BETWEEN 1 AND 99
        AND play_type IN ('pass', 'run', 'punt', 'field_goal')
)
SELECT season, posteam AS team, count(*) FILTER (goes) AS n_go,
    count(*) FILTER (play_type = 'punt') AS n_punts,
    count(*) FILTER (play_type = 'field_goal') AS n_kicks,
    count(*) FILTER (
        goes AND yards_gained >= ydstogo
        AND interception IS DISTINCT FROM 1 AND fumble_lost IS DISTINCT FROM 1
    ) AS n_converted,
    avg(goes::INT) AS go_rate, avg(league_rate) AS expected_go_rate
FROM decisions
GROUP BY ALL
