WITH lines (game_id, is_home, season, week, team, opponent, points, allowed) AS (
    SELECT game_id, true, season, week, home_team, away_team, home_score, away_score FROM games
    UNION ALL
    SELECT game_id, false, season, week, away_team, home_team, away_score, home_score FROM games
)
SELECT l.game_id, is_home, l.season, l.week, team, opponent, points,
    CASE sign(points - allowed) WHEN 1 THEN 'win' WHEN -1 THEN 'loss' WHEN 0 THEN 'tie' END
        AS outcome,
    count(play_id) AS n_plays, coalesce(sum(yards_gained), 0)::BIGINT AS yards,
    count(*) FILTER (sack = 1) AS sacks,
    count(*) FILTER (interception = 1 OR fumble_lost = 1) AS turnovers,
    avg(epa) AS epa, avg((epa > 0)::INT) AS success_rate
FROM lines AS l LEFT JOIN scrimmage_plays AS p ON p.game_id = l.game_id AND posteam = team
GROUP BY ALL
