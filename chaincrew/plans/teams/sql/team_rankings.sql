WITH per_side AS (
    SELECT season, side, team, avg(epa) AS epa FROM rated_sides GROUP BY ALL
),
figures AS (
    SELECT season, team, team_division AS division, o.epa AS off_epa, d.epa AS def_epa,
        o.epa - d.epa AS net_epa
    FROM per_side AS o JOIN per_side AS d USING (season, team) LEFT JOIN teams ON team = team_abbr
    WHERE o.side = 'offense' AND d.side = 'defense'
)
SELECT *,
    rank() OVER (PARTITION BY season ORDER BY off_epa DESC)::INT AS off_rank,
    rank() OVER (PARTITION BY season ORDER BY def_epa)::INT AS def_rank,
    rank() OVER (PARTITION BY season ORDER BY net_epa DESC)::INT AS net_rank,
    CASE WHEN division IS NOT NULL
        THEN rank() OVER (PARTITION BY season, division ORDER BY net_epa DESC)::INT
    END AS division_rank
FROM figures
