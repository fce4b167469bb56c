WITH items AS (
    SELECT *, unnest(pieces) AS item, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT DISTINCT offense_personnel, string_split(upper(offense_personnel), ',') AS pieces
        FROM participation
    )
),
groupings AS (
    SELECT offense_personnel,
        coalesce(first(trim(item)[1] ORDER BY place) FILTER (item LIKE '%RB%'), '0')
            || coalesce(first(trim(item)[1] ORDER BY place) FILTER (item LIKE '%TE%'), '0') AS name
    FROM items
    WHERE regexp_full_match(item, ' *[0-9] +(RB|TE|WR) *')
    GROUP BY ALL
),
agreed AS (
    SELECT season, old_game_id, play_id, min(name) AS name
    FROM participation JOIN groupings USING (offense_personnel)
    GROUP BY ALL
    HAVING count(DISTINCT groupings.name) = 1
),
labelled AS (
    SELECT *, count(*) OVER (PARTITION BY season, posteam) AS team_plays
    FROM rated_plays LEFT JOIN agreed USING (season, old_game_id, play_id)
    WHERE posteam IS NOT NULL
)
SELECT season, posteam AS team, coalesce(name, 'unknown') AS personnel, count(*) AS n_plays,
    count(*) / max(team_plays) AS usage, avg(if(pass = 1, 1, 0)) AS pass_rate, avg(epa) AS epa
FROM labelled
GROUP BY ALL
