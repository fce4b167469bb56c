WITH changes AS (
    SELECT *
    FROM (SELECT DISTINCT game_id, play_id, epa, fetched_at, download_id FROM play_versions)
    WINDOW seen AS (PARTITION BY game_id, play_id ORDER BY fetched_at NULLS FIRST, download_id)
    QUALIFY row_number() OVER seen = 1 OR epa IS DISTINCT FROM lag(epa) OVER seen
)
SELECT game_id, play_id, (row_number() OVER kept)::INT AS version, epa, fetched_at AS valid_from,
    lead(fetched_at) OVER kept AS valid_to, lead(play_id) OVER kept IS NULL AS is_current
FROM changes
WINDOW kept AS (PARTITION BY game_id, play_id ORDER BY fetched_at NULLS FIRST, download_id)
