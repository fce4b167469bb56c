WITH checked AS (
    SELECT game_id, play_id, season,
        [
            if((pass IN (0, 1) AND rush IN (0, 1) AND pass + rush < 2), NULL, 'bad_flags'),
            if((pass = 1 OR rush = 1) AND posteam || defteam IS NULL, 'missing_team', NULL),
            if(posteam = defteam, 'same_team', NULL),
            if((posteam IS NOT NULL AND posteam NOT IN (SELECT team_abbr FROM teams))
                OR (defteam IS NOT NULL AND defteam NOT IN (SELECT team_abbr FROM teams)),
                'unknown_team', NULL),
            if((pass = 1 OR rush = 1) AND (epa IS NULL OR isinf(epa)), 'missing_epa', NULL),
            if(down < 1 OR down > 4, 'bad_down', NULL),
            if(ydstogo < 0 OR yardline_100 < 1 OR yardline_100 > 99, 'bad_distance', NULL)
        ] AS verdicts
    FROM distinct_plays
)
SELECT game_id, play_id, season, list_filter(verdicts, lambda rule: rule IS NOT NULL) AS reasons
FROM checked
WHERE list_count(verdicts) > 0
