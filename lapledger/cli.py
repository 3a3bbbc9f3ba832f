"""Turns raw motor-racing pages, API responses, CSV files and row feeds into clean, joined tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapledger.catalog import discover_queries
from lapledger.domain import RACE_SCHEMA, RESULT_SEASONS, STOP_SEASONS
from lapledger.functions.urls import DEFAULT_SITES, Sites
from lapledger.plans.archive.stage import merge_folder
from lapledger.plans.merging.export import write_merged_export
from lapledger.plans.workflow.full_run import FullRun
from lapledger.session import build_session
from lapledger.sources.folders import read_data_folder, read_overrides
from lapledger.sources.tables import save_table


def season_list(text: str) -> list[int]:
    """Parse seasons and inclusive ranges, such as ``2012-2014,2020``, into a sorted list of distinct seasons."""
    seasons = set()
    for span in text.split(","):
        start, dash, end = span.partition("-")
        season_range = range(int(start), int(end if dash else start) + 1)
        if not season_range:
            raise ValueError(f"{span} runs backwards")
        seasons.update(season_range)
    return sorted(seasons)


def race_key(text: str) -> tuple[str, int, int]:
    """Parse a race key such as ``gt/2022/3`` into ``(series, season, round)``."""
    series, season, round_no = text.split("/")
    return series, int(season), int(round_no)


def _get_or_create_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _print_row_counts(**tables: DataFrame) -> None:
    for name, df in tables.items():
        print(f"{name}: {df.count()} rows")


def _run_command(options: argparse.Namespace) -> None:
    sites = Sites(
        options.wiki_root, options.index_title, options.api_root, options.wiki_series
    )
    seasons = options.result_seasons, options.stop_seasons
    run = FullRun(
        _get_or_create_session(options),
        options.data_dir,
        options.output_dir,
        *seasons,
        sites,
        options.extra_header,
    )
    if options.race:
        result = run.rerun(
            run.spark.createDataFrame(options.race, RACE_SCHEMA), options.load_no
        )
    else:
        result = run.resume() if options.resume else run.start()
    _print_row_counts(**vars(result))


def _merge_command(options: argparse.Namespace) -> None:
    spark = _get_or_create_session(options)
    files = read_data_folder(spark, options.folder, options.series)
    result = merge_folder(
        files, read_overrides(spark, options.overrides), options.output_dir
    )
    write_merged_export(result.merged, options.output_dir, options.extra_header)
    _print_row_counts(**vars(result))


def _query_command(options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    df = query(
        _get_or_create_session(options),
        options.data_dir,
        **({"output_dir": options.output_dir} if accepts_output_dir else {}),
    )
    if options.output_dir:
        df = save_table(df, f"{options.output_dir}/results", options.name)
    df.show(options.show)


def _list_command(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lapledger", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    run_parser = subparsers.add_parser(
        "run",
        help="run all stages, from stored pages and responses to the merged table",
    )
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument("output_dir")
    mode_group = run_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that are finished in output_dir",
    )
    mode_group.add_argument(
        "--race",
        type=race_key,
        action="append",
        help="recompute only this series/season/round",
    )
    run_parser.add_argument(
        "--load-no", type=int, default=2, help="marks the rows that --race writes"
    )
    run_parser.add_argument(
        "--result-seasons",
        type=season_list,
        default=RESULT_SEASONS,
        help="such as 2012-2023",
    )
    run_parser.add_argument(
        "--stop-seasons",
        type=season_list,
        default=STOP_SEASONS,
        help="such as 2019,2021-2023",
    )
    run_parser.add_argument(
        "--wiki-root",
        default=DEFAULT_SITES.wiki_root,
        help="how the pages' addresses begin",
    )
    run_parser.add_argument(
        "--wiki-series", help="the series, if the pages' addresses do not name one"
    )
    run_parser.add_argument(
        "--index-title",
        default=DEFAULT_SITES.index_title,
        help="an index page's name after its season",
    )
    run_parser.add_argument(
        "--api-root",
        default=DEFAULT_SITES.api_root,
        help="how the responses' addresses begin",
    )
    run_parser.set_defaults(command=_run_command)

    merge_parser = subparsers.add_parser(
        "merge-folder", help="merge a folder of per-race CSV files"
    )
    merge_parser.add_argument(
        "folder", help="holds {series}/{season}/ folders of API_... and WIKI_... files"
    )
    merge_parser.add_argument("output_dir")
    merge_parser.add_argument(
        "--series", help="the series, if the folder holds just its {season}/ folders"
    )
    merge_parser.add_argument(
        "--overrides", help="a CSV file of car number corrections"
    )
    merge_parser.set_defaults(command=_merge_command)
    for subparser in (run_parser, merge_parser):
        subparser.add_argument(
            "--extra-header",
            action="append",
            default=[],
            help="export this page column by name",
        )

    query_parser = subparsers.add_parser("query", help="run one job by name")
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data_dir", help="the folder of input tables")
    query_parser.add_argument(
        "output_dir",
        nargs="?",
        help="takes what the job saves, and its rows as results/{name}",
    )
    query_parser.add_argument(
        "--show", type=int, default=20, help="how many rows to print"
    )
    query_parser.set_defaults(command=_query_command)

    subparsers.add_parser("list", help="list the jobs that query can run").set_defaults(
        command=_list_command
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exit with an error message if an input is missing."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lapledger").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except FileNotFoundError as exc:
        raise SystemExit(str(exc)) from exc
