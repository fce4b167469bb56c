WITH sided AS (
    SELECT *, CASE side WHEN 'offense' THEN posteam ELSE defteam END AS team
    FROM all_plays, sides
    WHERE (pass = 1 OR rush = 1) AND epa IS NOT NULL AND team IS NOT NULL
)
SELECT season, side, team, count(*) AS n_plays, avg(epa) AS epa,
    avg((epa > 0)::INT) AS success_rate, team_color AS color
FROM sided LEFT JOIN teams ON team = team_abbr
GROUP BY ALL
