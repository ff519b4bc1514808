import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from helpers import assert_same_rows
from tenderlake.plans import merge_jobs
from tenderlake.schemas import  SILVER_COLUMNS
from tenderlake.sources.store import partitions_holding
from tenderlake.sources.tables import read_table

T = dt.datetime(2026, 10, 16, 1, 2, 3, tzinfo=dt.timezone.utc)
NO_TIME = [c for c in SILVER_COLUMNS if c != "data_coleta"]


def test_keyed_upsert_keeps_unsupplied_columns(spark):
    d = sf_dir("odd")
    got = merge_jobs.keyed_upsert(spark, d)
    store = read_table(spark, d, "silver_store")
    # Every stored key survives and no key appears twice.
    assert got.select("numero_controle_pncp").distinct().count() == got.count()
    assert store.join(got, "numero_controle_pncp", "left_anti").count() == 0
    # New keys carry no sector or collection time.
    new = got.join(store.select("numero_controle_pncp"), "numero_controle_pncp", "left_anti")
    assert new.where(F.col("ramo_mei").isNotNull() | F.col("data_coleta").isNotNull()).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_keyed_upsert_equals_in_memory_merge(spark, sf):
    from tenderlake.operators.dedup import latest_per_key
    from tenderlake.operators.flatten import flatten_select
    from tenderlake.operators.merge import keyed_merge

    d = sf_dir(sf)
    flat = flatten_select(read_table(spark, d, "notice_records"), keep=("arrival_seq",))
    incoming = latest_per_key(flat, "numero_controle_pncp", "arrival_seq", drop_blank_keys=False).drop("arrival_seq")
    want = keyed_merge(read_table(spark, d, "silver_store").select(*SILVER_COLUMNS), incoming, ["numero_controle_pncp"])
    assert_same_rows(merge_jobs.keyed_upsert(spark, d), want)


def test_partitions_holding_keys(spark):
    table = spark.createDataFrame([("a", "2026-01"), ("b", "2026-02"), ("c", None), (None, "2026-03")], "id string, month string")
    keys = spark.createDataFrame([("a",), ("a",), ("c",), (None,), ("new",)], "id string")
    assert set(partitions_holding(table, keys, "id", "month")) == {"2026-01", None, "2026-03"}
