WITH played AS (
    SELECT * FROM games
    WHERE game_type IS DISTINCT FROM 'POST' AND home_team <> away_team
        AND home_score IS NOT NULL AND away_score IS NOT NULL
),
results (season, team, points, allowed) AS (
    SELECT season, home_team, home_score, away_score FROM played
    UNION ALL
    SELECT season, away_team, away_score, home_score FROM played
)
SELECT season, team, count(*) FILTER (points > allowed) AS wins,
    count(*) FILTER (points < allowed) AS losses, count(*) FILTER (points = allowed) AS ties,
    sum(points)::BIGINT AS points_for, sum(allowed)::BIGINT AS points_against,
    count(*) * points_for ^ 2.37 / nullif(points_for ^ 2.37 + points_against ^ 2.37, 0)
        AS expected_wins,
    wins + ties / 2 - expected_wins AS luck
FROM results
GROUP BY season, team
