"""Expected output schemas for queries with exact results."""

RESULT_SCHEMAS = {
    "end_to_end": (
        "series string, season int, round int, driver_id string, row_idx int, driver_number int, n_pitstops bigint, "
        "median_pit_seconds double, position string, driver string, constructor string, laps int, finish_kind string, "
        "finish_seconds double, finish_status string, grid string, points decimal(6,2)"
    ),
    "resume_end_to_end": (
        "series string, season int, round int, driver_id string, row_idx int, driver_number int, n_pitstops bigint, "
        "median_pit_seconds double, position string, driver string, constructor string, laps int, finish_kind string, "
        "finish_seconds double, finish_status string, grid string, points decimal(6,2)"
    ),
    "unmatched_races": "series string, season int, round int, source string",
    "run_rejects": "stage string, url string, series string, season int, round int, reason string",
    "run_control_totals": "series string, season int, side string, outcome string, n_items bigint, n_races bigint",
    "rerun_chosen_races": (
        "series string, season int, round int, driver_id string, row_idx int, driver_number int, n_pitstops bigint, "
        "median_pit_seconds double, position string, driver string, constructor string, laps int, finish_kind string, "
        "finish_seconds double, finish_status string, grid string, points decimal(6,2), load_no int"
    ),
    "export_race_files": (
        "path string, source string, series string, season int, round int, n_records bigint, content string"
    ),
    "merge_all_intakes": (
        "intake string, series string, season int, round int, driver_id string, row_idx int, driver_number int, "
        "n_pitstops bigint, median_pit_seconds double, position string, constructor string, laps int, "
        "finish_kind string, finish_seconds double, finish_status string, points decimal(6,2), title string, "
        "category string"
    ),
    "backfill_seasons": (
        "series string, season int, round int, driver_id string, n_pitstops bigint, median_pit_seconds double, "
        "driver_number int, load_no int"
    ),
    "refresh_changed_races": (
        "series string, season int, round int, driver_id string, n_pitstops bigint, median_pit_seconds double, "
        "change string"
    ),
    "upsert_driver_numbers": (
        "series string, driver_id string, driver_number int, given_name string, family_name string, entry_id bigint, "
        "listed_at timestamp"
    ),
    "html_tables": (
        "url string, table_idx int, sortable boolean, n_rows int, n_cells int, is_index boolean, is_result boolean"
    ),
    "html_records": "url string, table_idx int, row_idx int, col_idx int, header string, value string",
    "season_links": "index_url string, table_idx int, series string, season int, round int, url string",
    "extract_classifications": (
        "series string, season int, round int, race string, url string, row_idx int, pos string, car_no string, "
        "driver string, constructor string, laps string, time_retired string, grid string, points string"
    ),
    "classification_feed": (
        "url string, series string, year int, race string, header array<string>, records array<array<string>>"
    ),
    "page_rejects": "url string, series string, season int, round int, reason string",
    "header_drift": (
        "season int, header string, n_tables bigint, share double, min_col int, max_col int, known boolean, "
        "example_url string"
    ),
    "page_revision_changes": (
        "fetch_id bigint, car_no string, url string, previous_id bigint, change string, old_pos string, "
        "new_pos string, old_points string, new_points string"
    ),
    "crawl_depth": "url string, depth int, n_inlinks bigint",
    "driver_dimension": "series string, driver_id string, driver_number int",
    "stop_summary": (
        "series string, season int, round int, driver_id string, n_pitstops bigint, median_pit_seconds double, "
        "driver_number int"
    ),
    "stop_summary_compat": (
        "series string, season int, round int, driver_id string, n_pitstops bigint, median_pit_seconds double, "
        "driver_number int, legacy_n_pitstops bigint, legacy_median_pit_seconds double, legacy_driver_number int, "
        "difference string"
    ),
    "flatten_pit_stops": (
        "series string, season int, round int, page_offset int, stop_idx int, driver_id string, lap int, stop_no int, "
        "time_of_day string, duration string"
    ),
    "response_rejects": (
        "url string, kind string, series string, season int, round int, reason string, n_fetches bigint"
    ),
    "season_round_counts": "series string, season int, n_rounds int, n_stored bigint, n_beyond bigint",
    "paging_gaps": (
        "series string, season int, round int, n_pages bigint, n_stops bigint, declared int, "
        "missing_offsets array<int>, complete boolean"
    ),
    "file_catalog": (
        "path string, source string, series string, season int, round int, file_name string, chosen boolean"
    ),
    "unmatched_files": "series string, season int, round int, source string, file_name string",
    "csv_cells": "path string, row_idx int, col_idx int, header string, value string",
    "infer_column_types": (
        "path string, col_idx int, header string, n_values bigint, n_nulls bigint, inferred_type string, "
        "usual_type string, deviates boolean"
    ),
    "union_result_files": (
        "series string, season int, round int, row_idx int, pos string, car_no string, driver string, "
        "constructor string, laps string, time_retired string, grid string, points string, extra array<string>"
    ),
    "file_rejects": "path string, reason string, source string",
    "merge_sources": (
        "series string, season int, round int, driver_id string, row_idx int, driver_number int, n_pitstops bigint, "
        "median_pit_seconds double, position string, driver string, constructor string, laps int, finish_kind string, "
        "finish_seconds double, finish_status string, grid string, points decimal(6,2)"
    ),
    "merged_csv_export": (
        "line_no bigint, driver_id string, n_pitstops bigint, median_pit_seconds double, driver_number int, "
        "position string, driver string, constructor string, laps int, time_retired string, grid string, "
        "points decimal(6,2), season int, round int, series string"
    ),
    "current_fetches": (
        "source string, url string, n_fetches bigint, n_versions bigint, current_id bigint, current_at timestamp, "
        "n_chars bigint, last_status int"
    ),
    "expected_inputs": "url string, kind string, series string, season int, round int, page_offset int, state string",
    "fetch_health": (
        "source string, month date, n_requests bigint, n_failed bigint, n_limited bigint, n_recovered bigint, "
        "median_wait_seconds double"
    ),
    "clean_durations": "stop_id bigint, duration string, seconds double",
    "clean_result_cells": (
        "result_id bigint, position string, place int, points decimal(6,2), driver_number int, laps int, "
        "grid_place int"
    ),
    "classify_finish": "result_id bigint, finish_kind string, seconds double, laps_behind int, finish_status string",
    "clean_classifications": (
        "series string, season int, round int, row_idx int, position string, driver_number int, laps int, "
        "points decimal(6,2), finish_kind string, finish_seconds double, finish_status string"
    ),
    "clean_classifications_compat": "result_id bigint, points int, finish_seconds double, finish_status string",
    "compat_differences": (
        "series string, season int, n_rows bigint, n_points bigint, n_times bigint, n_statuses bigint, n_races bigint, "
        "max_shift_seconds double"
    ),
    "effective_numbers": (
        "series string, season int, driver_id string, listed_number int, rule_id bigint, driver_number int"
    ),
    "driver_number_history": (
        "series string, driver_id string, version int, driver_number int, valid_from timestamp, valid_to timestamp"
    ),
    "merge_feeds": (
        "series string, season int, round int, driver_id string, row_idx int, driver_number int, n_pitstops bigint, "
        "median_pit_seconds double, position string, place int, grid_place int, constructor string, laps int, "
        "finish_kind string, finish_seconds double, finish_status string, points decimal(6,2)"
    ),
    "source_coverage": (
        "series string, season int, round int, scheduled boolean, race_name string, n_stops bigint, n_results bigint, "
        "state string"
    ),
    "unmatched_cars": (
        "series string, season int, round int, side string, driver_id string, row_idx int, driver_number int, "
        "reason string"
    ),
    "number_collisions": (
        "series string, season int, round int, driver_number int, n_drivers bigint, n_results bigint, "
        "driver_ids array<string>, n_merged bigint"
    ),
    "match_driver_names": "series string, driver string, n_rows bigint, driver_id string, distance int",
    "suggest_number_overrides": (
        "series string, season int, driver_id string, expected_number int, raced_number int, n_support bigint, "
        "n_rounds bigint"
    ),
    "classification_checks": (
        "series string, season int, round int, n_rows bigint, n_winners bigint, has_base_time boolean, "
        "n_unnumbered bigint, n_repeated bigint, n_bad_points bigint, n_inversions bigint, passed boolean"
    ),
    "stop_sequence_checks": (
        "series string, season int, round int, driver_id string, n_stops bigint, n_unnumbered bigint, "
        "n_missing bigint, n_doubled bigint"
    ),
    "first_stops_per_race": (
        "stop_id bigint, series string, season int, round int, driver_id string, stop_rank int, n_cut bigint"
    ),
    "season_standings": (
        "series string, season int, driver_number int, n_races bigint, points decimal(18,2), wins bigint, "
        "podiums bigint, best_place int, standing int"
    ),
    "standings_progression": (
        "series string, season int, round int, driver_number int, raced boolean, points decimal(18,2), standing int, "
        "behind decimal(18,2)"
    ),
    "retirement_causes": "season int, cause string, n_cars bigint, share double, mean_distance double",
    "stop_count_outcomes": (
        "season int, n_pitstops bigint, n_starts bigint, n_placed bigint, n_wins bigint, mean_place double, "
        "mean_points double, mean_gain double"
    ),
    "pit_time_correlation": (
        "series string, season int, n_pairs bigint, n_concordant bigint, n_discordant bigint, tau double"
    ),
    "order_without_stops": (
        "series string, season int, round int, driver_id string, pit_seconds double, net_seconds double, "
        "finish_rank int, net_rank int, gained int"
    ),
    "team_pit_ranking": (
        "series string, season int, constructor string, n_starts bigint, n_pitstops bigint, median_excess double, "
        "pit_rank int"
    ),
    "stint_lengths": (
        "series string, season int, round int, driver_id string, stint_no int, first_lap int, last_lap int, "
        "n_laps int, is_final boolean"
    ),
    "teammate_head_to_head": (
        "series string, season int, constructor string, driver_a string, driver_b string, n_races bigint, "
        "a_ahead bigint, b_ahead bigint, a_quicker bigint, b_quicker bigint"
    ),
    "teammate_components": "driver_id string, component string, n_members bigint, n_teammates bigint",
    "points_streaks": (
        "series string, driver_id string, n_streaks bigint, n_starts bigint, first_season int, first_round int, "
        "last_season int, last_round int, points decimal(18,2)"
    ),
    "driver_form": (
        "series string, season int, round int, driver_id string, n_previous int, mean_points double, "
        "mean_place double, mean_pit_seconds double, n_retired int"
    ),
    "driver_pagerank": "driver_id string, n_beaten bigint, score double",
    "driver_pit_factors": "driver_id string, n_stops bigint, factor double",
    "fastest_stops": (
        "circuit_id bigint, season int, stop_rank int, circuit_name string, stop_id bigint, series string, round int, "
        "driver_id string, seconds double"
    ),
    "circuit_pit_trend": (
        "circuit_id bigint, season int, circuit_name string, n_races bigint, n_stops bigint, median_seconds double, "
        "previous_season int, change_seconds double"
    ),
    "stop_outliers": (
        "stop_id bigint, series string, season int, round int, driver_id string, seconds double, race_median double, "
        "race_mad double, direction string"
    ),
    "pit_lane_traffic": "stop_id bigint, series string, season int, round int, n_overlaps bigint, n_at_entry bigint",
    "stop_duration_rollup": (
        "level string, category string, series string, season int, n_stops bigint, n_unreadable bigint, "
        "mean_seconds double, median_seconds double, p90_seconds double"
    ),
    "stream_stop_summary": (
        "series string, season int, round int, driver_id string, n_pitstops bigint, median_pit_seconds double, "
        "last_stopped_at timestamp"
    ),
    "stream_stop_windows": (
        "series string, window_start timestamp, n_stops bigint, n_unreadable bigint, min_seconds double, "
        "max_seconds double"
    ),
    "stream_pit_waves": (
        "series string, season int, round int, first_at timestamp, last_at timestamp, n_stops bigint, n_drivers bigint"
    ),
    "stream_response_ingest": (
        "series string, season int, round int, page_offset int, stop_idx int, driver_id string, lap int, stop_no int, "
        "time_of_day string, duration string, response_id bigint"
    ),
    "stream_page_classifications": (
        "url string, row_idx int, fetch_id bigint, pos string, car_no string, driver string, constructor string, "
        "laps string, time_retired string, grid string, points string"
    ),
    "stream_file_pairs": (
        "series string, season int, round int, api_file string, wiki_file string, state string, ready_at timestamp"
    ),
    "stream_merge_feeds": (
        "series string, season int, round int, driver_id string, row_idx int, driver_number int, n_pitstops bigint, "
        "median_pit_seconds double, position string, place int, grid_place int, constructor string, laps int, "
        "finish_kind string, finish_seconds double, finish_status string, points decimal(6,2)"
    ),
}
