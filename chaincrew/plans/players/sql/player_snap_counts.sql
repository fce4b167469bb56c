WITH appearances AS (
    SELECT game_id, side, team, player_id,
        count(DISTINCT play_id) OVER (PARTITION BY game_id, side, team) AS team_snaps
    FROM distinct_sides JOIN on_field USING (season, old_game_id, play_id, side)
    WHERE pass = 1 OR rush = 1
)
SELECT game_id, side, team, player_id, count(*) AS snaps, count(*) / max(team_snaps) AS snap_share
FROM appearances
GROUP BY ALL
