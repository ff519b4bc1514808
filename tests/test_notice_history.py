"""The version history against plain Python, loaded at once and batch by batch."""

import math
from collections import defaultdict

import pytest

from conftest import sf_dir
from helpers import assert_same_rows
from tenderlake.operators.flatten import flatten_select
from tenderlake.plans import notice_history as history
from tenderlake.session import new_run_folder
from tenderlake.sources.tables import read_table

KEY = "numero_controle_pncp"


def _plain(row):
    return tuple(None if isinstance(v, float) and math.isnan(v) else v for v in (row[c] for c in history.COMPARED))


def expected(store, records):
    found = defaultdict(list)
    for row in store:
        found[row[KEY]].append((row.data_coleta, _plain(row)))
    for row in sorted(records, key=lambda r: r.arrival_seq):
        if row[KEY] and row[KEY].strip():
            versions = found[row[KEY]]
            if not versions or versions[-1][1] != _plain(row):
                versions.append((row.collected_at, _plain(row)))
    for key, versions in found.items():
        ends = [v[0] for v in versions[1:]] + [None]
        for number, ((start, values), end) in enumerate(zip(versions, ends), 1):
            yield (key, number, start, end, *values)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_history_holds_every_version(spark, sf):
    records = flatten_select(read_table(spark, sf_dir(sf), "notice_records"), keep=("arrival_seq", "collected_at"))
    want = sorted(expected(read_table(spark, sf_dir(sf), "silver_store").collect(), records.collect()), key=str)
    got = sorted((tuple(row) for row in history.notice_history(spark, sf_dir(sf)).collect()), key=str)
    assert got == want


def test_loading_by_batch_equals_loading_at_once(spark):
    folder = sf_dir("odd")
    records = read_table(spark, folder, "notice_records")
    path = new_run_folder(spark, "history-batches")
    history.seed_history(read_table(spark, folder, "silver_store"), path)
    marks = records.approxQuantile("arrival_seq", [0.3, 0.7], 0)
    batches = [records.where(f"arrival_seq <= {marks[0]}"), records.where(f"arrival_seq > {marks[0]} and arrival_seq <= {marks[1]}"),
               records.where(f"arrival_seq > {marks[1]}")]
    for name, batch in enumerate(batches):
        history.extend_history(spark, path, batch, f"b{name}")
    whole = history.notice_history(spark, folder)
    assert_same_rows(history.read_history(spark, path), whole)
    history.extend_history(spark, path, batches[2], "again")
    assert_same_rows(history.read_history(spark, path), whole)
