WITH pattern (clause) AS (
    VALUES ('(?i:penalty on )([A-Z]+)(?:-[^,]*)?, ([^,]+), ([0-9]{1,3} yards|declined)')
),
clauses AS (
    SELECT season, unnest(regexp_extract_all(description, clause, 1)) AS team,
        unnest(regexp_extract_all(description, clause, 2)) AS foul,
        unnest(regexp_extract_all(description, clause, 3)) AS ruling
    FROM distinct_plays, pattern
    WHERE description ILIKE '%penalty%'
)
SELECT season, team, foul, count(*) FILTER (ruling <> 'declined') AS n_accepted,
    count(*) FILTER (ruling = 'declined') AS n_declined,
    coalesce(sum(TRY_CAST(split_part(ruling, ' ', 1) AS INT)), 0)::BIGINT AS yards
FROM clauses
GROUP BY ALL
