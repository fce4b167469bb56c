WITH pairs AS (
    SELECT season, own.player_id, other.player_id AS partner_id, count(*) AS n_shared,
        avg(epa) AS epa
    FROM rated_plays
    JOIN on_field AS own USING (season, old_game_id, play_id)
    JOIN on_field AS other USING (season, old_game_id, play_id, side)
    WHERE side = 'defense' AND own.player_id <> other.player_id
    GROUP BY ALL
)
SELECT season, player_id,
    row_number() OVER (PARTITION BY season, player_id ORDER BY n_shared DESC, partner_id)::INT
        AS position,
    partner_id, n_shared, epa
FROM pairs
QUALIFY position <= 3
