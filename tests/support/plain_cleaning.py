"""Pure-Python reference implementations of the cleaning and merge rules, applied per value and per race."""

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter

from lapledger.functions.headers import RESULT_HEADERS

race_key = itemgetter("series", "season", "round")


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_latest_fetch_by_url(fetches, id_column):
    successful_fetches = sorted(
        (row for row in fetches if row["status"] == 200),
        key=itemgetter("fetched_at", id_column),
    )
    return {row["url"]: row for row in successful_fetches}


def _match(pattern, text):
    return re.match(pattern, text, re.ASCII) if isinstance(text, str) else None


def whole(text):
    match = _match(r" *(\d{1,9})(\.0*)? *\Z", text)
    return int(match[1]) if match else None


def decimal(text):
    return Decimal(text) if _match(r" *[+-]?\d{1,9}(\.\d*)? *\Z", text) else None


def _seconds(hours, minutes, seconds):
    total = int(hours or 0) * 3600 + int(minutes or 0) * 60 + Decimal(seconds)
    return total.quantize(Decimal("0.001"), ROUND_HALF_UP)


def parse_stop_seconds(text):
    if match := _match(r"(?:(\d{1,6}):)?(\d{2}\.\d{3})", text):
        return _seconds(0, *match.groups())
    return None if decimal(text) is None else _seconds(0, 0, text)


def finish(text):
    if match := _match(r"(?:(\d{1,2}):)?(\d{1,2}):(\d{2}\.\d{3})", text):
        return "absolute", _seconds(*match.groups())
    if _match(r"(?i)\+?\s*\d{1,6}\s*laps?\b", text):
        return "lapped", None
    if match := _match(
        r"\+\s*(?:(?:(\d{1,6}):)?(\d{1,6}):)?(\d{1,6}(?:\.\d+)?)(?:\s|s\b|\[|$)", text
    ):
        return "gap", _seconds(*match.groups())
    return ("status" if text else None), None


def position(text):
    match = _match(r"(DSQ)\s\d", text) or _match(r"(?s).*?(\d+)\s\d", text)
    return match[1] if match else text or None


def points(text):
    match = _match(r"\s*(\d+(?:\.\d+)?)", text or "0")
    if not match or Decimal(match[1]) >= Decimal("9999.995"):
        return None
    return Decimal(match[1]).quantize(Decimal("0.01"), ROUND_HALF_UP)


def fields(headers, record):
    """Extract the raw classification fields from a record, resolving header aliases."""
    return {
        field: next(
            (record[headers.index(alias)] for alias in aliases if alias in headers),
            None,
        )
        for field, aliases in RESULT_HEADERS.items()
    }


def get_base_time(rows):
    kind, seconds = next(
        (finish(row["time_retired"]) for row in rows if position(row["pos"]) == "1"),
        (None, None),
    )
    return seconds if kind == "absolute" else None


def _clean_race_results(rows):
    base_time = get_base_time(rows)

    def get_finish_seconds(row):
        kind, seconds = finish(row["time_retired"])
        return (
            seconds
            if kind != "gap"
            else None if base_time is None else base_time + seconds
        )

    max_finish_seconds = max(
        (time for time in map(get_finish_seconds, rows) if time is not None),
        default=None,
    )
    for row in rows:
        kind, _ = finish(row["time_retired"])
        yield {
            **row,
            **{name: row[name] or None for name in ("driver", "constructor", "grid")},
            "driver_number": whole(row["car_no"]),
            "position": position(row["pos"]),
            "laps": whole(row["laps"]),
            "points": points(row["points"]),
            "finish_kind": kind,
            "finish_seconds": (
                max_finish_seconds if kind == "lapped" else get_finish_seconds(row)
            ),
            "finish_status": row["time_retired"] if kind == "status" else None,
        }


def resolve_driver_number(summary, overrides):
    matching_rules = [
        rule
        for rule in overrides
        if (rule["series"], rule["driver_id"])
        == (summary["series"], summary["driver_id"])
        and rule["from_season"] <= summary["season"]
    ]
    return max(
        matching_rules, key=itemgetter("from_season", "rule_id"), default=summary
    )["driver_number"]


def merge(summaries, raw_records, overrides):
    results_by_race = {
        race: list(_clean_race_results(rows))
        for race, rows in group_by(raw_records, race_key).items()
    }
    return [
        {**summary, **result}
        for summary in summaries
        if (driver_number := resolve_driver_number(summary, overrides)) is not None
        for result in results_by_race.get(race_key(summary), [])
        if result["driver_number"] == driver_number
    ]
