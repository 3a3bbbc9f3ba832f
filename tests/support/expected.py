"""Expected rows for every query that has an exact result."""

import csv
import io
import tempfile
from operator import itemgetter

from lapledger.sql_checks import has_check_sql
from tests.support import plain_files, plain_pages, plain_ratings, plain_responses
from tests.support.plain_cleaning import (
    get_base_time,
    resolve_driver_number,
    group_by,
    merge,
    race_key,
    whole,
)
from tests.support.tables import make_timestamp, load, sql_rows, write_data_dir


def _latest_page_records(data_dir):
    page_key = itemgetter("race", "url")
    races = group_by(plain_pages.extract_classifications(data_dir), race_key).values()
    return [
        row
        for rows in races
        for row in rows
        if page_key(row) == max(map(page_key, rows))
    ]


def _end_to_end(data_dir):
    return merge(
        plain_responses.stop_summary(data_dir),
        _latest_page_records(data_dir),
        load(data_dir, "number_overrides"),
    )


def _unmatched_races(data_dir):
    api = set(map(race_key, plain_responses.stop_summary(data_dir)))
    wiki = set(map(race_key, _latest_page_records(data_dir)))
    return [(*race, "API" if race in api else "WIKI") for race in api ^ wiki]


def _run_rejects(data_dir):
    yield from (
        {**reject, "stage": "pages"} for reject in plain_pages.page_rejects(data_dir)
    )
    for reject in (
        *plain_responses.response_rejects(data_dir),
        *plain_responses.find_unmatched_rounds(data_dir),
    ):
        if reject["kind"] == "drivers" or 2019 <= reject["season"] <= 2023:
            yield {
                **reject,
                "stage": "drivers" if reject["kind"] == "drivers" else "stops",
            }
    for race, rows in group_by(_latest_page_records(data_dir), race_key).items():
        if get_base_time(rows) is None:
            yield "merge", None, *race, "no_base_time"
    page_key = itemgetter("url", "series", "season", "round")
    all_pages = set(map(page_key, plain_pages.extract_classifications(data_dir)))
    yield from (
        ("merge", *page, "superseded_page")
        for page in all_pages - set(map(page_key, _latest_page_records(data_dir)))
    )


def _run_control_totals(data_dir):
    round_counts = plain_responses.get_round_counts(data_dir)
    overrides = load(data_dir, "number_overrides")
    summaries = plain_responses.stop_summary(data_dir)
    driver_numbers = {
        (*race_key(row), row["driver_id"]): resolve_driver_number(row, overrides)
        for row in summaries
    }
    unmatched_races = {race[:3] for race in _unmatched_races(data_dir)}
    merged_keys = {
        (*race_key(row), row["driver_number"]) for row in _end_to_end(data_dir)
    }
    latest_urls = {row["url"] for row in _latest_page_records(data_dir)}

    def classify_row(row, side, driver_number, **reject_flags):
        race = race_key(row)
        reject_flags |= {
            "unpaired_race": race in unmatched_races,
            "no_number": driver_number is None,
        }
        reject_flags["no_partner"] = (*race, driver_number) not in merged_keys
        return (
            *race[:2],
            side,
            next(filter(reject_flags.get, reject_flags), "merged"),
            race[2],
        )

    outcomes = [
        classify_row(
            stop,
            "stops",
            driver_numbers.get((*race_key(stop), stop["driver_id"])),
            other_season=not 2019 <= stop["season"] <= 2023,
            undeclared_round=plain_responses.get_round_reject_reason(
                round_counts, stop
            ),
            no_driver=stop["driver_id"] is None,
        )
        for stop in plain_responses.flatten_pit_stops(data_dir)
    ]
    for row in plain_pages.extract_classifications(data_dir):
        outcomes.append(
            classify_row(
                row,
                "results",
                whole(row["car_no"]),
                superseded_page=row["url"] not in latest_urls,
            )
        )
    return [
        (*key, len(group), len(set(group)))
        for key, group in group_by(outcomes, itemgetter(0, 1, 2, 3)).items()
    ]


def _rerun_chosen_races(data_dir):
    def load_initial_rows(table_name):
        return [
            tuple(row.values())
            for row in load(data_dir, table_name)
            if row.get("fetched_at", make_timestamp()).year < 2025
        ]

    with tempfile.TemporaryDirectory() as tmp_dir:
        table_names = ("page_fetches", "api_responses", "number_overrides")
        write_data_dir(
            tmp_dir, **{name: load_initial_rows(name) for name in table_names}
        )
        initial_rows, rerun_races = list(_end_to_end(tmp_dir)), {
            race[:3] for race in _unmatched_races(tmp_dir) if race[1] >= 2019
        }
    new_responses = [
        row for row in load(data_dir, "api_responses") if row["fetched_at"].year >= 2025
    ]
    rerun_races |= plain_responses.get_requested_races(new_responses)
    yield from (
        {**row, "load_no": 1}
        for row in initial_rows
        if race_key(row) not in rerun_races
    )
    yield from (
        {**row, "load_no": 2}
        for row in _end_to_end(data_dir)
        if race_key(row) in rerun_races
    )


def _export_race_files(data_dir):
    def build_file_row(source, race, title, lines):
        content = io.StringIO()
        csv.writer(content, lineterminator="\n").writerows(lines)
        path = "data/{}/{}/{source}_{}_{title}.csv".format(
            *race, source=source, title=title
        )
        return (
            path,
            source,
            *race,
            len(lines) - 1,
            "\ufeff" * (source == "WIKI") + content.getvalue(),
        )

    latest_urls = {row["url"] for row in _latest_page_records(data_dir)}
    for page in plain_pages.classification_pages(data_dir):
        if page["url"] in latest_urls:
            yield build_file_row(
                "WIKI",
                race_key(page),
                page["race"],
                [page["headers"], *page["records"]],
            )
    for race, rows in group_by(
        plain_responses.stop_summary(data_dir), race_key
    ).items():
        records = sorted(
            map(
                itemgetter(
                    "driver_id", "n_pitstops", "median_pit_seconds", "driver_number"
                ),
                rows,
            )
        )
        yield build_file_row(
            "API",
            race,
            race[1],
            [
                ["DriverId", "NPitstops", "MedianPitStopDuration", "DriverNumber"],
                *records,
            ],
        )


def _merge_all_intakes(data_dir):
    championships = {row["series"]: row for row in load(data_dir, "championships")}
    intakes = {
        "crawl": _end_to_end(data_dir),
        "archive": plain_files.merge_sources(data_dir),
        "feed": sql_rows(data_dir, "merge_feeds"),
    }
    for intake, rows in intakes.items():
        for row in rows:
            yield {
                "title": None,
                "category": None,
                **championships.get(row["series"], {}),
                **row,
                "intake": intake,
            }


REFERENCE_IMPLEMENTATIONS = {
    "end_to_end": _end_to_end,
    "resume_end_to_end": _end_to_end,
    "unmatched_races": _unmatched_races,
    "run_rejects": _run_rejects,
    "run_control_totals": _run_control_totals,
    "rerun_chosen_races": _rerun_chosen_races,
    "export_race_files": _export_race_files,
    "merge_all_intakes": _merge_all_intakes,
    "stream_response_ingest": plain_responses.flatten_pit_stops,
    **{
        implementation.__name__: implementation
        for implementation in (
            plain_pages.html_tables,
            plain_pages.html_records,
            plain_pages.season_links,
            plain_pages.extract_classifications,
            plain_pages.classification_feed,
            plain_pages.page_rejects,
            plain_pages.header_drift,
            plain_pages.page_revision_changes,
            plain_pages.crawl_depth,
            plain_pages.stream_page_classifications,
            plain_responses.flatten_pit_stops,
            plain_responses.driver_dimension,
            plain_responses.stop_summary,
            plain_responses.stop_summary_compat,
            plain_responses.backfill_seasons,
            plain_responses.refresh_changed_races,
            plain_responses.response_rejects,
            plain_responses.season_round_counts,
            plain_responses.paging_gaps,
            plain_responses.expected_inputs,
            plain_files.csv_cells,
            plain_files.infer_column_types,
            plain_files.union_result_files,
            plain_files.file_rejects,
            plain_files.merge_sources,
            plain_files.merged_csv_export,
            plain_ratings.teammate_components,
            plain_ratings.driver_pagerank,
            plain_ratings.driver_pit_factors,
        )
    },
}


def get_expected_rows(query_name, data_dir):
    """Return a query's expected rows from its DuckDB SQL, falling back to its Python reference implementation."""
    return (
        sql_rows(data_dir, query_name)
        if has_check_sql(query_name)
        else list(REFERENCE_IMPLEMENTATIONS[query_name](data_dir))
    )
