"""Key columns and default seasons shared by all jobs."""

SEASON_KEY = ["series", "season"]
RACE_KEY = [*SEASON_KEY, "round"]
RACE_DRIVER_KEY = [*RACE_KEY, "driver_id"]
RACE_CAR_KEY = [*RACE_KEY, "driver_number"]
SERIES_DRIVER_KEY = ["series", "driver_id"]
RACE_SCHEMA = "series string, season int, round int"

# Default seasons for a run. Pit stop timing data starts later than race results.
RESULT_SEASONS = tuple(range(2012, 2024))
STOP_SEASONS = tuple(range(2019, 2024))
