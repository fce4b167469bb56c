"""Rating, prediction and recommendation models fitted to play-by-play data."""
