-- Common table expressions that every definition may use.
all_plays AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(epa) THEN epa END AS epa) FROM plays
),
distinct_plays AS (
    SELECT DISTINCT * FROM all_plays
),
scrimmage_plays AS (
    SELECT * FROM distinct_plays WHERE pass = 1 OR rush = 1
),
rated_plays AS (
    SELECT * FROM scrimmage_plays WHERE epa IS NOT NULL
),
dropbacks AS (
    SELECT * FROM distinct_plays WHERE pass = 1 AND passer_player_id IS NOT NULL
),
sides (side, prefix) AS (
    VALUES ('offense', 'off_'), ('defense', 'def_')
),
distinct_sides AS (
    SELECT *,
        CASE side WHEN 'offense' THEN posteam ELSE defteam END AS team,
        CASE side WHEN 'offense' THEN defteam ELSE posteam END AS opponent
    FROM distinct_plays, sides
    WHERE team IS NOT NULL
),
rated_sides AS (
    SELECT * FROM distinct_sides WHERE (pass = 1 OR rush = 1) AND epa IS NOT NULL
),
looks AS (
    SELECT *, nflverse_game_id AS game_id, nflverse_play_id AS play_id FROM charting
),
tag_names (tag, place) AS (
    VALUES ('screen', 0), ('trick', 1), ('motion', 2), ('no_huddle', 3), ('rpo', 4),
        ('play_action', 5)
),
look_tags AS (
    SELECT charting_id, season, game_id, play_id, tag, place,
        [is_screen_pass, is_trick_play, is_motion, is_no_huddle, is_rpo, is_play_action][place + 1]
            AS is_tagged
    FROM looks, tag_names
),
play_tags AS (
    SELECT season, game_id, play_id, tag, place, bool_or(is_tagged) AS is_tagged
    FROM look_tags
    GROUP BY ALL
),
-- Scrimmage rows as the charts count them: repeats kept, once per participation row and side.
chart_rows AS (
    SELECT p.*, side, prefix, CASE side WHEN 'offense' THEN posteam ELSE defteam END AS team
    FROM all_plays AS p LEFT JOIN participation USING (season, old_game_id, play_id), sides
    WHERE (pass = 1 OR rush = 1) AND team IS NOT NULL
),
complete_teams AS (
    SELECT team_abbr AS team, team_logo_espn AS logo, team_color AS color, team_color2
    FROM teams
    WHERE team_name IS NOT NULL AND team_logo_espn IS NOT NULL AND team_color IS NOT NULL
),
on_field AS (
    SELECT DISTINCT season, old_game_id, play_id, side, trim(piece, ' ') AS player_id
    FROM (
        SELECT *, unnest(string_split(
            CASE side WHEN 'offense' THEN offense_players ELSE defense_players END, ';')) AS piece
        FROM participation, sides
    )
    WHERE player_id <> ''
),
good_downloads AS (
    SELECT *,
        row_number() OVER (PARTITION BY season ORDER BY fetched_at, download_id)::INT AS version,
        row_number() OVER (PARTITION BY season ORDER BY fetched_at DESC, download_id DESC) = 1
            AS is_newest
    FROM downloads
    WHERE http_status = 200 AND download_id IN (SELECT download_id FROM play_reloads)
),
-- The original plays (version 0) and the rows of every good download, in the stored types.
play_versions AS (
    SELECT season, game_id, play_id, old_game_id, week, posteam, defteam, pass, rush, epa, down,
        ydstogo, series, series_success, passer_player_id, passer_player_name,
        NULL::BIGINT AS download_id, NULL::TIMESTAMPTZ AS fetched_at, 0 AS version
    FROM all_plays
    UNION ALL
    SELECT season, game_id, play_id, old_game_id, week, posteam, defteam,
        CASE WHEN pass = trunc(pass) THEN TRY_CAST(pass AS INT) END,
        CASE WHEN rush = trunc(rush) THEN TRY_CAST(rush AS INT) END,
        CASE WHEN NOT isnan(epa) THEN epa END,
        CASE WHEN down = trunc(down) THEN TRY_CAST(down AS INT) END,
        CASE WHEN ydstogo = trunc(ydstogo) THEN TRY_CAST(ydstogo AS INT) END,
        CASE WHEN series = trunc(series) THEN TRY_CAST(series AS INT) END,
        CASE WHEN series_success = trunc(series_success) THEN TRY_CAST(series_success AS INT) END,
        passer_player_id, passer_player_name, download_id, fetched_at, version
    FROM play_reloads JOIN good_downloads USING (download_id)
),
-- Archived files with their records, which are null where the body is no JSON array of objects.
documents AS (
    SELECT * EXCLUDE (elements),
        CASE WHEN len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) = len(elements)
            THEN elements END AS records
    FROM (
        SELECT *, CASE WHEN json_type(parsed) = 'ARRAY' THEN parsed -> '$[*]' END AS elements
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS parsed FROM chart_files)
    )
),
document_records AS (
    SELECT file_id, position::INT AS position, coalesce(fields[1], fields[2]) AS name,
        fields[3]::DOUBLE AS x, fields[4]::DOUBLE AS y, fields[5]::DOUBLE AS r, fields[6] AS logo,
        coalesce(fields[7], fields[8]) AS color, fields[9] AS secondary_color
    FROM (
        SELECT file_id, position, list_transform(
            json_extract(record, ['$.name', '$.data.name', '$.data.x', '$.data.y', '$.data.r',
                '$.logo', '$.color', '$."primary color"', '$."secondary color"']),
            lambda field: CASE WHEN field::VARCHAR <> 'NaN' THEN field ->> '$' END) AS fields
        FROM (
            SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS position
            FROM documents
        )
    )
)
