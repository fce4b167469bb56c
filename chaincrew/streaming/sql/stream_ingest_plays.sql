SELECT game_id, play_id, season, week, posteam, defteam, pass, rush, epa, time_of_day
FROM distinct_plays
