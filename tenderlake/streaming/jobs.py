"""Streaming jobs over a data folder: seed working tables, drain the topics, return the result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tenderlake.operators import gold
from tenderlake.plans.gold_tables import read_gold_tables, refresh_gold, write_gold_tables
from tenderlake.plans.silver_table import read_silver_table, seed_silver_table
from tenderlake.session import new_run_folder
from tenderlake.sources.tables import read_table
from tenderlake.streaming.gold_stream import GoldStreamPaths, run_gold_stream
from tenderlake.streaming.silver_stream import SilverStreamPaths, run_silver_stream


def _topic(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/notice_messages.parquet"


def _seed(spark: SparkSession, data_dir: str, root: str, with_gold: bool) -> None:
    store = read_table(spark, data_dir, "silver_store")
    seed_silver_table(store, f"{root}/silver")
    if with_gold:
        write_gold_tables(gold.gold_rebuild(store), f"{root}/gold", f"{root}/work-seed")


def stream_silver(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The Silver table after draining the whole raw topic into it."""
    root = new_run_folder(spark, "stream-silver")
    _seed(spark, data_dir, root, with_gold=False)
    run_silver_stream(spark, _topic(data_dir), SilverStreamPaths.under(root), run_time)
    return read_silver_table(spark, f"{root}/silver")


def run_both_streams(spark: SparkSession, data_dir: str, root: str, run_time=None, refresh=refresh_gold) -> None:
    """Seed Silver and Gold under ``root``, drain the raw topic into Silver, then the transformed topic into Gold."""
    _seed(spark, data_dir, root, with_gold=True)
    silver_paths = SilverStreamPaths.under(root)
    run_silver_stream(spark, _topic(data_dir), silver_paths, run_time)
    run_gold_stream(spark, silver_paths.transformed_topic, GoldStreamPaths.under(root), run_time, refresh)


def stream_gold(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The five Gold tables after the raw topic has flowed through Silver into Gold."""
    root = new_run_folder(spark, "stream-gold")
    run_both_streams(spark, data_dir, root, run_time)
    return read_gold_tables(spark, f"{root}/gold")


DEAD_LETTER_SCHEMA = "msg_key string, msg_value string, reason string, batch_id long"


def read_silver_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """The Silver messages a Gold stream under ``root`` has set aside."""
    path = GoldStreamPaths.under(root).dead_letters
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        return spark.createDataFrame([], DEAD_LETTER_SCHEMA)
    return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(path)


def dead_letter_silver(spark: SparkSession, data_dir: str, refresh=refresh_gold) -> DataFrame:
    """Silver messages set aside because their Gold write failed; empty when every write succeeds.

    A failing Gold batch is dead-lettered and the run fails with its error.
    """
    root = new_run_folder(spark, "dead-letter-silver")
    run_both_streams(spark, data_dir, root, refresh=refresh)
    return read_silver_dead_letters(spark, root)
