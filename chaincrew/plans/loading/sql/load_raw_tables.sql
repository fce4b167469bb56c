WITH keyed (dataset, season, game, play, epa) AS (
    SELECT 'plays', season, game_id, play_id, epa FROM all_plays
    UNION ALL
    SELECT 'participation', season, old_game_id, play_id, NULL FROM participation
    UNION ALL
    SELECT 'charting', season, game_id, play_id, NULL FROM looks
)
SELECT dataset, season, count(*) AS n_rows,
    count(*) FILTER (game IS NULL OR play IS NULL) AS n_null_key,
    count(DISTINCT (game, play)) FILTER (game IS NOT NULL AND play IS NOT NULL) AS n_keys,
    CASE WHEN dataset = 'plays' THEN count(epa) END AS n_epa
FROM keyed
GROUP BY dataset, season
UNION ALL
SELECT 'teams', NULL, count(*), count(*) - count(team_abbr), count(DISTINCT team_abbr), NULL
FROM teams
