SELECT season, game_id, play_id, old_game_id, posteam, defteam, pass, rush, epa,
    participation.season IS NOT NULL AS matched, offense_formation, offense_personnel,
    defense_personnel, defenders_in_box, number_of_pass_rushers
FROM all_plays LEFT JOIN participation USING (season, old_game_id, play_id)
