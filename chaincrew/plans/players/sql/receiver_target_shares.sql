WITH thrown AS (
    SELECT *, count(*) OVER (PARTITION BY season, posteam) AS team_targets,
        count(*) OVER (PARTITION BY season, posteam, receiver_player_id, passer_player_id)
            AS from_passer
    FROM distinct_plays
    WHERE pass = 1 AND receiver_player_id IS NOT NULL AND posteam IS NOT NULL
)
SELECT season, posteam AS team, receiver_player_id, count(*) AS targets,
    count(*) FILTER (complete_pass = 1) AS catches, count(*) / max(team_targets) AS target_share,
    avg(air_yards) AS mean_air_yards, avg(epa) AS epa,
    first(passer_player_id ORDER BY from_passer DESC, passer_player_id)
        FILTER (passer_player_id IS NOT NULL) AS main_passer_id
FROM thrown
GROUP BY ALL
