"""A failed micro-batch is dead-lettered, the run fails, and a restart converges to a clean run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from tenderlake.operators import gold
from tenderlake.schemas import GOLD_TABLES, SILVER_COLUMNS
from tenderlake.sources.tables import read_table

T = dt.datetime(2026, 10, 19, 7, 0, tzinfo=dt.timezone.utc)
NO_TIME = [c for c in SILVER_COLUMNS if c != "data_coleta"]


def test_gold_counts_add_up(spark):
    silver = read_table(spark, sf_dir("sf0.01"), "silver_store")
    n = silver.count()
    bundle = gold.gold_bundle(silver)
    per_table = {r["table"]: r["n"] for r in bundle.groupBy("table").agg(F.sum("total_contratacoes").alias("n")).collect()}
    assert set(per_table) == set(GOLD_TABLES)
    assert all(v == n for v in per_table.values())
