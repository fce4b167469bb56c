SELECT season, week, side, team, count(*) AS n_plays, count(*) FILTER (epa > 0) AS n_success,
    count(*) FILTER (epa <= 0) AS n_failure, coalesce(sum(epa), 0) AS epa_sum
FROM distinct_sides
WHERE pass = 1 OR rush = 1
GROUP BY ALL
