WITH RECURSIVE used AS (
    SELECT season, game_id, play_id, epa, tag, place, is_tagged
    FROM rated_plays JOIN play_tags USING (season, game_id, play_id)
),
held AS (
    SELECT *, count(*) OVER same_tag AS season_plays,
        avg(if(is_tagged, 1, 0)) OVER same_tag AS single_support
    FROM used
    WINDOW same_tag AS (PARTITION BY season, tag)
    QUALIFY is_tagged
),
tag_sets AS (
    SELECT season, game_id, play_id, epa, season_plays, tag AS tags, place,
        single_support AS expected_support
    FROM held
    UNION ALL
    SELECT season, game_id, play_id, s.epa, s.season_plays, tags || '+' || tag, held.place,
        expected_support * single_support
    FROM tag_sets AS s JOIN held USING (season, game_id, play_id)
    WHERE held.place > s.place
)
SELECT season, tags, count(*) AS n_plays, avg(epa) AS epa, count(*) / max(season_plays) AS support,
    support / max(expected_support) AS lift
FROM tag_sets
GROUP BY season, tags
