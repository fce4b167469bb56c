WITH per_side AS (
    SELECT season, version, download_id, side,
        CASE side WHEN 'offense' THEN posteam ELSE defteam END AS team, avg(epa) AS epa
    FROM play_versions LEFT JOIN participation USING (season, old_game_id, play_id), sides
    WHERE pass = 1 OR rush = 1
    GROUP BY ALL
),
latest AS (
    SELECT season, max(version) AS last_version FROM play_versions GROUP BY ALL
)
SELECT season, version, team, o.download_id, o.epa AS x, d.epa AS y,
    version = last_version AS is_current
FROM per_side AS o
JOIN per_side AS d USING (season, version, team)
JOIN complete_teams USING (team)
JOIN latest USING (season)
WHERE o.side = 'offense' AND d.side = 'defense' AND x IS NOT NULL AND y IS NOT NULL
