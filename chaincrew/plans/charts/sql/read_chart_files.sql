SELECT file_id, coalesce(position, 0) AS position, chart, season,
    CASE WHEN records IS NULL THEN 'unreadable' WHEN len(records) = 0 THEN 'empty' ELSE 'ok' END
        AS status,
    name, x, y, r, logo, color, secondary_color
FROM documents LEFT JOIN document_records USING (file_id)
