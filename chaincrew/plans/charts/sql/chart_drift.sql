WITH pairs AS (
    SELECT file_id, chart, season,
        lag(file_id) OVER (PARTITION BY chart, season ORDER BY written_at, file_id)
            AS previous_file_id
    FROM documents
    WHERE records IS NOT NULL
    QUALIFY previous_file_id IS NOT NULL
),
points AS (
    SELECT file_id, name, x
    FROM document_records
    WHERE name IS NOT NULL
    QUALIFY position = min(position) OVER (PARTITION BY file_id, name)
),
old_points AS (
    SELECT pairs.file_id, name, x FROM pairs JOIN points ON points.file_id = previous_file_id
),
names AS (
    SELECT file_id, name, n.name IS NOT NULL AS in_new, o.name IS NOT NULL AS in_old,
        abs(n.x - o.x) AS shift
    FROM points AS n FULL JOIN old_points AS o USING (file_id, name)
)
SELECT file_id, chart, season, previous_file_id,
    count(*) FILTER (NOT in_old) AS n_added,
    count(*) FILTER (NOT in_new) AS n_dropped,
    count(*) FILTER (in_old AND in_new) AS n_kept,
    max(shift) AS max_shift,
    first(name ORDER BY shift DESC, name) FILTER (shift IS NOT NULL) AS top_mover
FROM pairs LEFT JOIN names USING (file_id)
GROUP BY ALL
