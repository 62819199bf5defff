"""Tests for stored tables and temporary staging tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit
from pyspark.sql.types import StructType

from tests.checks import configured, rows
from worktally.files import Location
from worktally.scratch import restage, get_shared_folder, stage, staging_scope
from worktally.sources.stored import StoredTable, pin_parameters

SCHEMA = "key string, version int"


@pytest.fixture
def batch(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA).coalesce(1)


@pytest.fixture
def open_table(spark, output):
    return lambda **options: StoredTable(
        Location(spark, output), StructType.fromDDL(SCHEMA), **options
    )


@pytest.mark.parametrize(
    ("max_folders", "share", "kinds"),
    [(32, 0, "sbbb"), (2, 0, "sbbsb"), (2, 100, "sbbrbr")],
)
def test_commit_upserts_and_deletes_keys(
    open_table, batch, output, monkeypatch, max_folders, share, kinds
):
    monkeypatch.setattr("worktally.sources.stored.SNAPSHOT_AT_SHARE", share)
    table = open_table(key=["key"], max_folders=max_folders)
    assert (table.last_batch, rows(table.read())) == (-1, [])

    table.load(batch(("a", 1), ("a", 2), ("b", 1), ("c", 1)))
    table.commit(1, batch(("a", 3)), cleared=batch(("a", 0), ("b", 0)))
    table.commit(2, batch(("d", 1), ("d", 1)))
    table.commit(3, batch(("b", 2)), cleared=batch(("a", 0)))

    table = open_table(key=["key"])
    assert (
        "".join(
            folder.name.split("-")[1][0] for folder in sorted(Path(output).iterdir())
        )
        == kinds
    )
    assert rows(table.read()) == [("b", 2), ("c", 1), ("d", 1), ("d", 1)]
    assert rows(table.read(through=1)) == [("a", 3), ("c", 1)]
    assert rows(table.changes_since(1)) == [
        ("a", 3, -1),
        ("b", 2, 1),
        ("d", 1, 1),
        ("d", 1, 1),
    ]


def test_log_commits_are_idempotent_and_reads_start_at_latest_snapshot(
    open_table, batch
):
    log = open_table(max_folders=2)
    for batch_id in (1, 1, 2, 3, 2, 4):
        log.commit(batch_id, batch(("a", batch_id)))
    log.load(batch(("late", 0)))

    assert rows(log.read()) == [("a", 1), ("a", 2), ("a", 3), ("a", 4)]
    assert len({Path(file).parent for file in log.read().inputFiles()}) == 2


def test_append_new_deduplicates_by_id_column(open_table, batch):
    log = open_table()
    assert rows(log.append_new(1, batch(("a", 1), ("a", 1), ("b", 5)), "version")) == [
        ("a", 1),
        ("b", 5),
    ]
    assert rows(log.append_new(2, batch(), "version")) == []
    for _ in range(2):
        assert rows(log.append_new(3, batch(("b", 5), ("c", 3)), "version")) == [
            ("c", 3)
        ]
    assert rows(log.read(), "key") == [("a",), ("b",), ("c",)]


def test_merge_keeps_highest_version(open_table, batch):
    table = open_table(key=["key"])
    table.load(batch(("a", None), ("b", 5)))
    table.merge(
        1, batch(("a", 1), ("a", 2), ("b", 4), ("c", 1)), ["version"], note="first"
    )
    table.merge(2, batch(("a", 2), ("c", 0)), ["version"])

    assert rows(table.read()) == [("a", 2), ("b", 5), ("c", 1)]
    assert rows(table.changes_since(1)) == []
    assert table.notes() == ["first"]


@pytest.mark.parametrize("max_folders", [1, 32])
def test_key_lookup_prunes_files(spark, open_table, batch, max_folders):
    table = open_table(key=["key"], max_folders=max_folders)
    many_files_conf = {
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, many_files_conf):
        table.load(
            spark.range(20_000).select(
                col("id").cast("string").alias("key"), lit(1).alias("version")
            )
        )
    table.merge(1, batch(("7", 2)), ["version"])

    matched = table.rows_for(batch(("7", 0)))
    assert len(table.read().inputFiles()) == 41 and len(matched.inputFiles()) <= 3
    assert rows(matched) == [("7", 2)]
    assert rows(table.rows_for(batch(("8", 0), ("absent", 0)))) == [("8", 1)]
    assert (
        table.rows_for(
            spark.range(0, 40_000, 4).select(col("id").cast("string").alias("key"))
        ).count()
        == 5_000
    )


def test_failed_commit_leaves_table_unchanged_and_can_be_retried(open_table, batch):
    table = open_table(key=["key"])
    table.load(batch(("a", 1)))
    with pytest.raises(PySparkException):
        table.commit(
            1,
            batch(("a", 2), ("b", 3)).filter(assert_true(col("version") < 3).isNull()),
        )
    assert (table.last_batch, rows(table.read())) == (0, [("a", 1)])

    table.commit(1, batch(("a", 2)))
    assert rows(table.read()) == [("a", 2)]


def test_pin_parameters_rejects_changed_values(spark, output):
    pin_parameters(Location(spark, output), category="ROLLOUT")
    pin_parameters(Location(spark, output), category="ROLLOUT")
    with pytest.raises(ValueError, match="new output folder"):
        pin_parameters(Location(spark, output), category="OTRA")


def test_staging_scope_deletes_only_its_own_tables(spark):
    outer = stage(spark.range(3))
    with staging_scope():
        inner_file = Location(spark, stage(spark.range(1)).inputFiles()[0])
        assert (
            inner_file.exists()
            and get_shared_folder(spark).removeprefix("file:") in inner_file.path
        )
    assert not inner_file.exists()
    assert outer.count() == 3


def test_restage_deletes_previous_staged_table_but_not_source_data(spark):
    first = stage(spark.range(3))
    first_file = Location(spark, first.inputFiles()[0])
    second = restage(first, first.filter("id > 0"))
    assert not first_file.exists() and second.count() == 2
    with pytest.raises(KeyError):
        restage(spark.read.parquet(*second.inputFiles()), spark.range(1))
    assert second.count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
