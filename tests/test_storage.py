"""Test persisted tables, raw files and temporary storage. The edge-case cell values are synthetic."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from lapledger.domain import RACE_SCHEMA
from lapledger.plans.archive.catalog import build_catalog
from lapledger.sources.csv_tables import CsvTable
from lapledger.sources.folders import read_data_folder
from lapledger.sources.incremental import BatchLog, KeyedTable
from lapledger.sources.race_folders import (
    BUCKETS_SETTING,
    PartitionedRaceTable,
    build_season_scope,
)
from lapledger.sources.tables import read_table
from lapledger.workspace import (
    materialize,
    run_concurrently,
    session_settings,
    get_shared_folder,
    short_lived_tables,
)
from tests.support.checks import assert_rows_equal, list_data_files, table

# Every string of up to three characters that CSV readers and writers treat specially.
TEXTS = [
    None,
    "NULL",
    *(
        "".join(chars)
        for length in range(4)
        for chars in product('é",\n\r \\#\0\ufeff', repeat=length)
    ),
]


def test_csv_round_trip_preserves_text(spark, tmp_path):
    schema = "text string, number int"
    rows = [(text, number) for number, text in enumerate(TEXTS)]
    csv_table = CsvTable(
        spark, str(tmp_path / "texts"), schema, ["Time/Retired", "No."]
    )
    csv_table.replace(table(spark, [("earlier edition", 0)], schema))
    csv_table.replace(table(spark, rows, schema))
    assert_rows_equal(csv_table.read(), rows)
    assert all(
        file.read_text().startswith("Time/Retired,No.\n")
        for file in tmp_path.glob("texts/*.csv")
    )


NOTES_SCHEMA = f"{RACE_SCHEMA}, note string"
NOTES = [
    (series, season, race, "old")
    for series in ("gt", "kart")
    for season in (2021, 2022)
    for race in range(9)
]


def write_notes(spark, path, file_format="parquet"):
    notes_table = PartitionedRaceTable(spark, str(path), NOTES_SCHEMA, file_format)
    notes_table.replace(
        table(spark, NOTES, NOTES_SCHEMA), build_season_scope(spark, [2021, 2022])
    )
    return notes_table


def test_single_race_read_and_overwrite_touch_only_its_partition(spark, tmp_path):
    notes_table = write_notes(spark, tmp_path)
    race_df = table(spark, [("gt", 2022, 1)], RACE_SCHEMA)
    files_before = list_data_files(tmp_path, ".")
    with session_settings(spark, {BUCKETS_SETTING: "7"}):
        [partition_file] = notes_table.read(race_df).inputFiles()
        notes_table.replace(
            table(spark, [("gt", 2022, 1, "new")], NOTES_SCHEMA), race_df
        )
    assert [
        partition_file.endswith(str(file))
        for file in files_before - list_data_files(tmp_path, ".")
    ] == [True]
    assert len(list_data_files(tmp_path, ".")) == len(files_before) == 8
    assert_rows_equal(
        notes_table.read(),
        [(*row[:3], "new" if row[:3] == ("gt", 2022, 1) else "old") for row in NOTES],
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_replace_with_empty_input_clears_scope(spark, tmp_path, file_format):
    notes_table = write_notes(spark, tmp_path, file_format)
    empty_df = table(spark, [], NOTES_SCHEMA)
    notes_table.replace(empty_df, build_season_scope(spark, [2021, 2030]))
    notes_table.replace(
        empty_df, table(spark, [("gt", 2022)], "series string, season int")
    )
    assert_rows_equal(
        notes_table.read(), [row for row in NOTES if row[:2] == ("kart", 2022)]
    )


def test_crash_during_overwrite_preserves_other_races(spark, tmp_path, monkeypatch):
    def delete_files_and_fail(*_):
        for file in list_data_files(tmp_path, "season=2022"):
            file.unlink()
        raise OSError("lost the cluster")

    notes_table = write_notes(spark, tmp_path)
    empty_df = table(spark, [], NOTES_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(PartitionedRaceTable, "_overwrite_folders", delete_files_and_fail)
        notes_table.replace(
            empty_df, table(spark, [("gt", 2022)], "series string, season int")
        )
    notes_table.replace(empty_df, build_season_scope(spark, [2021]))
    assert_rows_equal(
        notes_table.read(), [row for row in NOTES if row[:2] == ("kart", 2022)]
    )


def test_batch_log_ignores_uncommitted_and_replayed_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    log.append(spark.range(1), 0)
    spark.range(50, 60).write.parquet(log.folder(1))
    assert_rows_equal(log.read(), [(0,)])

    log.append(spark.range(1, 2), 1)
    log.append(spark.range(70, 80), 1)
    assert_rows_equal(log.read(), [(0,), (1,)])


def test_upsert_never_overwrites_newer_version(spark, tmp_path):
    schema = "id int, version int, text string"
    keyed_table = KeyedTable(
        spark, str(tmp_path), schema, ["id"], ["version"], snapshot_every=2
    )
    for batch in ([(1, 5, "newer"), (2, 1, "x")], [(2, 2, None)], [(1, 4, "older")]):
        keyed_table.upsert(table(spark, batch, schema), keyed_table.next_batch_id())
    assert_rows_equal(keyed_table.read(), [(1, 5, "newer"), (2, 2, None)])
    assert keyed_table.superseded_folders() == [f"{tmp_path}/changes/from-0"]
    assert not any(
        folder in file
        for folder in keyed_table.superseded_folders()
        for file in keyed_table.read().inputFiles()
    )


def test_data_folder_is_read_as_files_table(spark, tmp_path):
    root = tmp_path / "race data é"
    contents = {
        "gt/2021/WIKI_1_São 100%25.csv": "\ufeffPos.\r\n1",
        "gt/2021/old/API_1_a.csv": "x",
        "notes.txt": "y",
    }
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())

    files_df = read_data_folder(spark, str(root))
    assert_rows_equal(
        files_df.select("path", "content"),
        [(f"data/{name}", content) for name, content in contents.items()],
    )
    series_catalog_df = build_catalog(
        read_data_folder(spark, f"{root}/gt/", series="cup")
    )
    assert_rows_equal(
        series_catalog_df.select("series", "season", "round", "source"),
        [("cup", 2021, 1, "WIKI")],
    )


def test_missing_inputs_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="pit_stops.parquet"):
        read_table(spark, str(tmp_path), "pit_stops")
    with pytest.raises(FileNotFoundError, match="no data folder"):
        read_data_folder(spark, str(tmp_path / "data"))


def test_cleanup_deletes_only_short_lived_tables(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            retained_df = materialize(spark.range(2))
            with short_lived_tables():
                run_concurrently(
                    spark,
                    lambda: materialize(retained_df),
                    lambda: materialize(retained_df),
                )
                assert len(list(tmp_path.glob("lapledger/*"))) == 3
    [folder] = tmp_path.glob("lapledger/*")
    assert {Path(file).parent.name for file in retained_df.inputFiles()} == {
        folder.name
    }


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
