SELECT season, week, game_id, play_id, side,
    CASE side WHEN 'offense' THEN posteam ELSE defteam END AS team,
    CASE side WHEN 'offense' THEN defteam ELSE posteam END AS opponent,
    epa,
    (pass = 1) IS TRUE AS is_dropback,
    (rush = 1) IS TRUE AS is_rush,
    (pass = 1 OR rush = 1) IS TRUE AS is_scrimmage,
    (down IN (1, 2)) IS TRUE AS is_early_down,
    (down IN (3, 4)) IS TRUE AS is_late_down,
    (ydstogo <= 3) IS TRUE AS is_short,
    epa > 0 AS is_success
FROM all_plays, sides
WHERE team IS NOT NULL
