"""Discovers the race files in a data folder using only their paths.

Paths match ``data/{series}/{season}/{source}_{round}_...``. ``API`` files hold stop summaries, and ``WIKI`` files hold
classifications. If a race has several files from one source, the one whose name sorts last is *selected*.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from lapledger.domain import RACE_KEY
from lapledger.functions.text import regexp_extract_or_null
from lapledger.operators.joins import sort_merge_join, lookup
from lapledger.operators.picks import latest_per_key
from lapledger.plans.merging.join import find_unpaired_races

HAS_RACE = "season IS NOT NULL AND round IS NOT NULL"

_RACE_FILE_PATTERN = r"^data/([^/]+)/([^/]+)/((API|WIKI)[^/]*)\z"
_SOURCE_RACE_KEY = ["source", *RACE_KEY]


def get_race_files(files: DataFrame) -> DataFrame:
    """Return files from either source, with ``source``, ``file_name`` and the race key. Unparseable keys are null."""
    path = col("path")
    series, season_dir, file_name, source = (
        regexp_extract(path, _RACE_FILE_PATTERN, group) for group in range(1, 5)
    )
    return files.filter(path.rlike(_RACE_FILE_PATTERN)).withColumns(
        {
            "source": source,
            "series": series,
            "season": regexp_extract_or_null(season_dir, r"^(\d{4})\z").cast("int"),
            "round": regexp_extract_or_null(
                file_name, r"^[^_]*_(\d{1,9})(?:_|\z)"
            ).cast("int"),
            "file_name": file_name,
        }
    )


def build_catalog(files: DataFrame) -> DataFrame:
    """List every race file's path and keys, with a ``chosen`` flag marking the selected files."""
    race_files = get_race_files(files.select("path"))
    selected_names = (
        race_files.filter(HAS_RACE)
        .groupBy(_SOURCE_RACE_KEY)
        .agg(F.max("file_name").alias("chosen_name"))
    )
    return lookup(race_files, selected_names, _SOURCE_RACE_KEY).selectExpr(
        "path", *_SOURCE_RACE_KEY, "file_name", "file_name <=> chosen_name AS chosen"
    )


def get_selected_files(files: DataFrame) -> DataFrame:
    """Return the selected file for each race and source, with all its columns."""
    return latest_per_key(
        get_race_files(files).filter(HAS_RACE), _SOURCE_RACE_KEY, ["file_name"]
    )


def unpaired_files(files: DataFrame) -> DataFrame:
    """Return the selected files whose race has no file from the other source."""
    return find_unpaired_races(
        get_race_files(files).filter(HAS_RACE).select(*RACE_KEY, "source", "file_name")
    )


def get_paired_files(files: DataFrame) -> DataFrame:
    """Return the selected files whose race has both sources. Pairing uses only paths, so the rest need no parsing."""
    return sort_merge_join(
        get_selected_files(files), unpaired_files(files), _SOURCE_RACE_KEY, "anti"
    )
