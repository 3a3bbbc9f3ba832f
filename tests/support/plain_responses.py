"""Reference implementations of the API response jobs, using the standard library's JSON parser."""

import json
import re
from operator import itemgetter
from statistics import median

from tests.support.plain_cleaning import (
    get_latest_fetch_by_url,
    group_by,
    race_key,
    parse_stop_seconds,
    whole,
)
from tests.support.tables import make_timestamp, load

_NUMBER_PATTERN = r"0|[1-9]\d{0,8}"
_URL_PATTERN = re.compile(
    rf"https://api\.example/([^/]+)/(?:drivers|({_NUMBER_PATTERN})/({_NUMBER_PATTERN}|last)/pitstops)\?limit=100&offset=({_NUMBER_PATTERN})"
)


def _get_nested(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _list_or_none(value):
    return value if isinstance(value, list) else None


def _parse_json(body):
    try:
        return json.loads(body or "")
    except ValueError:
        return None


def _parse_requests(responses, kind_filter=None):
    latest_by_url = get_latest_fetch_by_url(responses, "response_id")
    for url, fetches in group_by(responses, itemgetter("url")).items():
        if not (match := _URL_PATTERN.fullmatch(url)) or (
            match[3] == "last" and match[4] != "0"
        ):
            continue
        kind = {None: "drivers", "last": "last"}.get(match[3], "stops")
        body = _parse_json(_get_nested(latest_by_url, url, "body"))
        races = _list_or_none(_get_nested(body, "MRData", "RaceTable", "Races"))
        if kind_filter in (None, kind):
            yield {
                "url": url,
                "kind": kind,
                "series": match[1],
                **dict(
                    zip(
                        ("season", "round", "page_offset"),
                        map(whole, match.groups()[1:]),
                    )
                ),
                "n_fetches": len(fetches),
                "response_id": _get_nested(latest_by_url, url, "response_id"),
                "body": body,
                "drivers": _list_or_none(
                    _get_nested(body, "MRData", "DriverTable", "Drivers")
                ),
                "n_rounds": whole(_get_nested(body, "MRData", "RaceTable", "round")),
                "stops": (
                    _list_or_none(_get_nested(races[0], "PitStops")) if races else races
                ),
            }


def _load_responses(data_dir):
    return load(data_dir, "api_responses")


def get_requested_races(responses):
    return set(map(race_key, _parse_requests(responses, "stops")))


def _extract_stops(responses):
    for page in _parse_requests(responses, "stops"):
        for stop_idx, stop in enumerate(page["stops"] or [], start=page["page_offset"]):
            yield {
                **page,
                "stop_idx": stop_idx,
                "driver_id": _get_nested(stop, "driverId"),
                "lap": whole(_get_nested(stop, "lap")),
                "stop_no": whole(_get_nested(stop, "stop")),
                "time_of_day": _get_nested(stop, "time"),
                "duration": _get_nested(stop, "duration"),
            }


def _summaries(responses):
    def summarize_stops(stops):
        valid_durations = [
            seconds
            for stop in stops
            if (seconds := parse_stop_seconds(stop["duration"])) is not None
        ]
        return len(stops), float(median(valid_durations)) if valid_durations else None

    groups = group_by(
        _extract_stops(responses), itemgetter("series", "season", "round", "driver_id")
    )
    return {
        key: summarize_stops(stops)
        for key, stops in groups.items()
        if key[-1] is not None
    }


def flatten_pit_stops(data_dir):
    return _extract_stops(_load_responses(data_dir))


def _extract_driver_numbers(responses):
    return {
        (page["series"], driver["driverId"]): whole(
            _get_nested(driver, "permanentNumber")
        )
        for page in sorted(
            _parse_requests(responses, "drivers"), key=itemgetter("page_offset")
        )
        for driver in page["drivers"] or []
        if _get_nested(driver, "driverId") is not None
    }


def driver_dimension(data_dir):
    return [
        (*key, number)
        for key, number in _extract_driver_numbers(_load_responses(data_dir)).items()
    ]


def get_round_counts(data_dir):
    return {
        (request["series"], request["season"]): request["n_rounds"]
        for request in _parse_requests(_load_responses(data_dir), "last")
    }


def stop_summary(data_dir, seasons=range(2019, 2024)):
    round_counts = get_round_counts(data_dir)
    driver_numbers = {row[:2]: row[2] for row in driver_dimension(data_dir)}
    for (series, season, round_no, driver_id), (n_pitstops, seconds) in _summaries(
        _load_responses(data_dir)
    ).items():
        if season in seasons and 1 <= round_no <= (
            round_counts.get((series, season)) or 0
        ):
            yield {
                "series": series,
                "season": season,
                "round": round_no,
                "driver_id": driver_id,
                "n_pitstops": n_pitstops,
                "median_pit_seconds": seconds,
                "driver_number": driver_numbers.get((series, driver_id)),
            }


def stop_summary_compat(data_dir):
    url_suffixes = (
        "offset=0",
        *(f"drivers?limit=100&offset={offset}" for offset in range(100, 1200, 100)),
    )
    legacy_responses = [
        response
        for response in _load_responses(data_dir)
        if response["url"].endswith(url_suffixes)
    ]
    driver_numbers = _extract_driver_numbers(legacy_responses)
    summaries = _summaries(legacy_responses)
    skipped_races = {
        key[:3]
        for key in summaries
        if driver_numbers.get((key[0], key[3]), "unlisted") is None
    }
    for row in stop_summary(data_dir):
        key = *race_key(row), row["driver_id"]
        legacy_values = (
            (*summaries[key], driver_numbers.get((key[0], key[3])))
            if key in summaries
            else (None,) * 3
        )
        mismatch_flags = {
            "race_abandoned": key in summaries and key[:3] in skipped_races,
            "later_stop_pages": legacy_values[0] != row["n_pitstops"],
            "later_driver_pages": legacy_values[2] != row["driver_number"],
        }
        legacy_output = (
            (None,) * 3 if mismatch_flags["race_abandoned"] else legacy_values
        )
        yield *row.values(), *legacy_output, next(
            filter(mismatch_flags.get, mismatch_flags), None
        )


def get_round_reject_reason(round_counts, row):
    """Return the reject reason for a page or stop whose round is not declared for its season, otherwise None."""
    if (n_rounds := round_counts.get((row["series"], row["season"]))) is None:
        return "no_round_count"
    return None if 1 <= row["round"] <= n_rounds else "beyond_last_round"


def find_unmatched_rounds(data_dir):
    """Yield rejects for non-empty pit stop pages in undeclared rounds and for declared rounds with no page."""
    round_counts = get_round_counts(data_dir)
    pages = list(_parse_requests(_load_responses(data_dir), "stops"))
    yield from (
        {**page, "reason": reason}
        for page in pages
        if page["stops"] and (reason := get_round_reject_reason(round_counts, page))
    )
    declared_races = {
        (*season_key, round_no)
        for season_key, n_rounds in round_counts.items()
        for round_no in range(1, (n_rounds or 0) + 1)
    }
    for series, season, round_no in declared_races - set(map(race_key, pages)):
        url = f"https://api.example/{series}/{season}/{round_no}/pitstops?limit=100&offset=0"
        yield {
            "url": url,
            "kind": "stops",
            "series": series,
            "season": season,
            "round": round_no,
            "reason": "not_stored",
        }


def backfill_seasons(data_dir):
    return [
        {**row, "load_no": 1 if row["season"] < 2023 else 2}
        for row in stop_summary(data_dir, range(2019, 2025))
    ]


def refresh_changed_races(data_dir):
    old = _summaries(
        [
            response
            for response in _load_responses(data_dir)
            if response["fetched_at"] < make_timestamp(year=2024)
        ]
    )
    new = _summaries(_load_responses(data_dir))
    for key in old.keys() - new.keys():
        yield *key, None, None, "deleted"
    for key, values in new.items():
        yield *key, *values, (
            "inserted"
            if key not in old
            else "unchanged" if old[key] == values else "updated"
        )


def response_rejects(data_dir):
    for request in _parse_requests(_load_responses(data_dir)):
        content = request["n_rounds" if request["kind"] == "last" else request["kind"]]
        reject_flags = {
            "bad_status": request["response_id"] is None,
            "malformed": not isinstance(request["body"], dict),
            "missing_key": content is None,
            "empty": not content and request["kind"] != "drivers",
        }
        if any(reject_flags.values()):
            yield {**request, "reason": next(filter(reject_flags.get, reject_flags))}


def season_round_counts(data_dir):
    stored_races = {
        race_key(page)
        for page in _parse_requests(_load_responses(data_dir), "stops")
        if page["response_id"]
    }
    for season_key, n_rounds in get_round_counts(data_dir).items():
        in_range_flags = [
            1 <= race[2] <= (n_rounds or 0)
            for race in stored_races
            if race[:2] == season_key
        ]
        yield *season_key, n_rounds, in_range_flags.count(True), in_range_flags.count(
            False
        )


def paging_gaps(data_dir):
    non_empty_pages = [
        page
        for page in _parse_requests(_load_responses(data_dir), "stops")
        if page["stops"]
    ]
    for race, pages in group_by(non_empty_pages, race_key).items():
        declared_total = max(
            {whole(_get_nested(page["body"], "MRData", "total")) for page in pages}
            - {None},
            default=None,
        )
        missing_offsets = sorted(
            set(range(0, declared_total or 0, 100))
            - {page["page_offset"] for page in pages}
        )
        n_stops = sum(len(page["stops"]) for page in pages)
        yield *race, len(
            pages
        ), n_stops, declared_total, missing_offsets, declared_total == n_stops and not missing_offsets


def expected_inputs(data_dir):
    def get_required_requests(series):
        api_url = f"https://api.example/{series}"
        for season in range(2012, 2024):
            yield f"https://wiki.example/{series}/{season}_Championship", "index", series, season, None, None
        for offset in range(0, 1200, 100):
            yield f"{api_url}/drivers?limit=100&offset={offset}", "drivers", series, None, None, offset
        for season in range(2019, 2024):
            yield f"{api_url}/{season}/last/pitstops?limit=100&offset=0", "last", series, season, None, 0
            for round_no in range(1, (round_counts.get((series, season)) or 0) + 1):
                yield f"{api_url}/{season}/{round_no}/pitstops?limit=100&offset=0", "stops", series, season, round_no, 0

    round_counts = get_round_counts(data_dir)
    fetches_by_url = group_by(
        [*load(data_dir, "page_fetches"), *_load_responses(data_dir)], itemgetter("url")
    )
    for championship in load(data_dir, "championships"):
        for request in (
            get_required_requests(championship["series"])
            if championship["intake"] == "crawl"
            else []
        ):
            statuses = [fetch["status"] for fetch in fetches_by_url[request[0]]]
            yield *request, (
                "ok" if 200 in statuses else "failed" if statuses else "missing"
            )
