WITH cells AS (
    SELECT *, if(pass = 1, 'dropback', 'rush') AS kind,
        CASE WHEN ydstogo <= 3 THEN 'short' WHEN ydstogo <= 6 THEN 'medium'
            WHEN ydstogo > 6 THEN 'long' END AS distance
    FROM rated_sides
)
SELECT season, side,
    coalesce(nullif(concat_ws(',',
        if(grouping(team) = 0, 'team', NULL), if(grouping(down) = 0, 'down', NULL),
        if(grouping(kind) = 0, 'kind', NULL), if(grouping(distance) = 0, 'distance', NULL)
    ), ''), 'none') AS grouped_by,
    team, down, kind, distance, count(*) AS n_plays, avg(epa) AS epa,
    avg((epa > 0)::INT) AS success_rate
FROM cells
GROUP BY season, side, CUBE (team, down, kind, distance)
