WITH names AS (
    SELECT season, passer_player_id, passer_player_name AS name
    FROM dropbacks
    WHERE passer_player_name IS NOT NULL
    GROUP BY season, passer_player_id, passer_player_name
    QUALIFY row_number() OVER (
        PARTITION BY season, passer_player_id ORDER BY count(*) DESC, passer_player_name
    ) = 1
),
qualified AS (
    SELECT season, passer_player_id, name, count(*) AS dropbacks,
        count(*) FILTER (complete_pass = 1) AS completions,
        coalesce(sum(yards_gained) FILTER (complete_pass = 1), 0)::BIGINT AS yards,
        count(*) FILTER (touchdown = 1) AS touchdowns,
        count(*) FILTER (interception = 1) AS interceptions, count(*) FILTER (sack = 1) AS sacks,
        avg(epa) AS epa, avg((epa > 0)::INT) AS success_rate
    FROM dropbacks LEFT JOIN names USING (season, passer_player_id)
    GROUP BY ALL
    HAVING count(*) > 90
)
SELECT *,
    CASE WHEN epa IS NOT NULL
        THEN rank() OVER (PARTITION BY season ORDER BY epa DESC NULLS LAST)::INT END AS epa_rank
FROM qualified
