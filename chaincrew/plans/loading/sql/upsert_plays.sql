SELECT * EXCLUDE (fetched_at, version), min(version) OVER play > 0 AS is_new
FROM play_versions
WINDOW play AS (PARTITION BY game_id, play_id)
QUALIFY row_number() OVER (play ORDER BY fetched_at DESC NULLS LAST, download_id DESC) = 1
