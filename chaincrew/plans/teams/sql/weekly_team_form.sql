SELECT DISTINCT season, side, team, week,
    count(*) OVER this_week AS n_plays, avg(epa) OVER this_week AS epa,
    avg(epa) OVER (to_date RANGE 3 PRECEDING) AS epa_last4, avg(epa) OVER to_date AS epa_to_date,
    avg((epa > 0)::INT) OVER to_date AS success_to_date
FROM rated_sides
WINDOW this_week AS (PARTITION BY season, side, team, week),
    to_date AS (PARTITION BY season, side, team ORDER BY week)
