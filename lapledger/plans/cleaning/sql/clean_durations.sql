-- uses: timed_stops
SELECT stop_id, duration, ms / 1000 AS seconds FROM timed_stops
