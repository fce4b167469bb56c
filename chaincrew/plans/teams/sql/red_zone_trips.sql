WITH trips AS (
    SELECT season, side, team, count(*) FILTER (touchdown = 1) > 0 AS scored,
        count(*) FILTER (field_goal_result = 'made') > 0 AS kicked
    FROM distinct_sides
    WHERE drive IS NOT NULL
    GROUP BY season, side, team, game_id, drive
    HAVING count(down) FILTER (yardline_100 BETWEEN 1 AND 20) > 0
)
SELECT season, side, team, count(*) AS n_trips, count(*) FILTER (scored) AS n_touchdowns,
    count(*) FILTER (kicked AND NOT scored) AS n_field_goals, avg(scored::INT) AS touchdown_rate
FROM trips
GROUP BY ALL
