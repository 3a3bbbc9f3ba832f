"""Reference implementations of the data file jobs, using the standard library's CSV reader."""

import csv
import io
import re
from collections import Counter
from operator import itemgetter

from lapledger.functions.headers import KNOWN_HEADERS
from tests.support.plain_cleaning import (
    get_base_time,
    decimal,
    fields,
    group_by,
    merge,
    whole,
)
from tests.support.tables import load, sql_rows

_SUMMARY_HEADERS = ["DriverId", "NPitstops", "MedianPitStopDuration", "DriverNumber"]


def parse_csv_rows(content):
    return [
        line
        for line in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        if line
    ]


def parse_catalog_files(data_dir):
    content_by_path = {
        row["path"]: row["content"] for row in load(data_dir, "data_files")
    }
    for entry in sql_rows(data_dir, "file_catalog"):
        headers, *lines = parse_csv_rows(content_by_path[entry["path"]]) or [[]]
        valid_lines = [line for line in lines if len(line) <= len(headers)]
        padded_records = [
            [text or None for text in line] + [None] * (len(headers) - len(line))
            for line in valid_lines
        ]
        yield {
            **entry,
            "headers": headers,
            "records": padded_records,
            "has_long_line": len(valid_lines) < len(lines),
        }


def get_chosen_files(data_dir, source):
    return [
        file
        for file in parse_catalog_files(data_dir)
        if file["chosen"] and file["source"] == source
    ]


def csv_cells(data_dir):
    return [
        (file["path"], row_idx, col_idx, header, value)
        for file in parse_catalog_files(data_dir)
        for row_idx, record in enumerate(file["records"])
        for col_idx, (header, value) in enumerate(zip(file["headers"], record))
    ]


def infer_column_types(data_dir):
    def profile_column(values):
        non_null_values = [value for value in values if value is not None]
        type_checks = {
            "empty": not non_null_values,
            "integer": all(
                re.fullmatch(r" *[+-]?[0-9]{1,9} *", value or "") for value in values
            ),
            "float": None not in map(decimal, non_null_values),
            "text": True,
        }
        return {
            "n_values": len(non_null_values),
            "n_nulls": values.count(None),
            "inferred_type": next(filter(type_checks.get, type_checks)),
        }

    columns = [
        {
            **file,
            "col_idx": index,
            "header": file["headers"][index],
            **profile_column(values),
        }
        for file in parse_catalog_files(data_dir)
        for index, values in enumerate(zip(*file["records"]))
    ]
    for group in group_by(columns, itemgetter("source", "header")).values():
        [(most_common_type, _)] = Counter(
            sorted(column["inferred_type"] for column in group)
        ).most_common(1)
        yield from (
            {
                **column,
                "usual_type": most_common_type,
                "deviates": column["inferred_type"] != most_common_type,
            }
            for column in group
        )


def union_result_files(data_dir):
    for file in get_chosen_files(data_dir, "WIKI"):
        for row_idx, record in enumerate(file["records"]):
            cells = zip(file["headers"], record)
            extra_fields = [
                f"{name}={value}"
                for name, value in cells
                if value and name not in KNOWN_HEADERS
            ]
            yield {
                **file,
                "row_idx": row_idx,
                **fields(file["headers"], record),
                "extra": extra_fields,
            }


def file_rejects(data_dir):
    def get_reject_flags(file):
        headers = file["headers"]
        records = file["records"]
        if not file["chosen"]:
            return {
                (
                    "bad_key"
                    if None in (file["season"], file["round"])
                    else "superseded"
                ): True
            }
        reject_flags = {"long_line": file["has_long_line"], "no_records": not records}
        if records and file["source"] == "API":
            reject_flags["missing_column"] = not set(_SUMMARY_HEADERS) <= set(headers)
        elif records:
            get_required_fields = itemgetter(
                "pos", "car_no", "laps", "time_retired", "points"
            )
            reject_flags["missing_column"] = None in get_required_fields(
                fields(headers, headers)
            )
            reject_flags["no_base_time"] = (
                get_base_time([fields(headers, record) for record in records]) is None
            )
        return reject_flags

    return [
        (file["path"], reason, file["source"])
        for file in parse_catalog_files(data_dir)
        for reason, applies in get_reject_flags(file).items()
        if applies
    ]


def merge_sources(data_dir):
    def parse_summary(file, record):
        raw_values = dict(reversed(list(zip(file["headers"], record))))
        driver_id, n_pitstops, seconds, driver_number = map(
            raw_values.get, _SUMMARY_HEADERS
        )
        seconds = None if decimal(seconds) is None else float(seconds)
        parsed_values = {
            "n_pitstops": whole(n_pitstops),
            "median_pit_seconds": seconds,
            "driver_number": whole(driver_number),
        }
        return {**file, "driver_id": driver_id, **parsed_values}

    summaries = [
        parse_summary(file, record)
        for file in get_chosen_files(data_dir, "API")
        for record in file["records"]
    ]
    return merge(
        summaries, union_result_files(data_dir), load(data_dir, "number_overrides")
    )


def merged_csv_export(data_dir):
    sort_key = itemgetter(
        "series",
        "season",
        "round",
        "driver_id",
        "row_idx",
        "n_pitstops",
        "median_pit_seconds",
    )
    sorted_rows = sorted(
        merge_sources(data_dir),
        key=lambda row: [(value is None, value) for value in sort_key(row)],
    )
    for line_no, row in enumerate(sorted_rows, start=1):
        time_retired = (
            row["finish_status"]
            if row["finish_seconds"] is None
            else f"{row['finish_seconds']:.3f}"
        )
        yield {**row, "line_no": line_no, "time_retired": time_retired}
