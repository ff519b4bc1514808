"""Tables change in one step, or not at all."""

import pytest

from conftest import sf_dir
from helpers import assert_same_rows
from tenderlake.plans.silver_table import merge_into_silver, read_silver_table, seed_silver_table
from tenderlake.schemas import SILVER_COLUMNS
from tenderlake.session import new_run_folder
from tenderlake.sources import store
from tenderlake.sources.tables import read_table

SCHEMA = "k long, year int, month string"


def rows(spark, *values):
    from pyspark.sql.types import _parse_datatype_string

    return spark.createDataFrame(list(values), SCHEMA), _parse_datatype_string(SCHEMA)


def test_only_touched_partitions_change(spark):
    path = new_run_folder(spark, "store")
    first, schema = rows(spark, (1, 2025, "a b"), (2, 2025, None), (3, None, "c"))
    read = lambda: {tuple(r) for r in store.read_partitioned(spark, path, schema).collect()}
    assert store.read_partitioned(spark, path, schema).count() == 0
    store.write_table(first, path, ["year", "month"])
    assert read() == {(1, 2025, "a b"), (2, 2025, None), (3, None, "c")}
    kept = store.read_partitioned(spark, path, schema)
    store.replace_partitions(rows(spark, (4, 2025, "a b"))[0], path, ["year", "month"], [(2025, "a b"), (2025, None)])
    assert read() == {(4, 2025, "a b"), (3, None, "c")}
    # A reader that had begun still finds the rows of its version.
    assert {r.k for r in kept.collect()} == {1, 2, 3}
    assert len(store.unused_folders(spark, path)) == 2
    store.write_table(rows(spark)[0], path, ["year", "month"])
    assert store.read_partitioned(spark, path, schema).count() == 0


def test_two_runs_cannot_commit_over_each_other(spark, monkeypatch):
    path = new_run_folder(spark, "store")
    table, schema = rows(spark, (1, 2025, "a"))
    store.write_table(table, path, ["month"])
    seen = store.read_manifest(spark, path)
    store.replace_partitions(rows(spark, (2, 2025, "b"))[0], path, ["month"], [("b",)])
    monkeypatch.setattr(store, "read_manifest", lambda *_: seen)
    with pytest.raises(store.ConcurrentCommit):
        store.replace_partitions(rows(spark, (3, 2025, "c"))[0], path, ["month"], [("c",)])
    monkeypatch.undo()
    assert {r.k for r in store.read_partitioned(spark, path, schema).collect()} == {1, 2}


def test_a_merge_that_dies_before_its_commit_loses_no_notice(spark, monkeypatch):
    root = new_run_folder(spark, "dying-merge")
    stored = read_table(spark, sf_dir("odd"), "silver_store").select(*SILVER_COLUMNS)
    seed_silver_table(stored, f"{root}/silver")
    incoming = stored.replace("Outros", "Compras", ["ramo_mei"])

    def die(*_):
        raise OSError("made up for the test: the run ends here")

    monkeypatch.setattr(store, "_commit", die)
    with pytest.raises(OSError):
        merge_into_silver(spark, f"{root}/silver", incoming, f"{root}/work")
    monkeypatch.undo()
    assert_same_rows(read_silver_table(spark, f"{root}/silver"), stored)
    merge_into_silver(spark, f"{root}/silver", incoming, f"{root}/work")
    assert_same_rows(read_silver_table(spark, f"{root}/silver"), incoming)
