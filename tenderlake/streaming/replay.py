"""Applying the messages of failed batches once their fault is mended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlake.plans.silver_reports import transformed_message_values
from tenderlake.plans.silver_table import VERSION, merge_into_silver, read_silver_table
from tenderlake.schemas import SILVER_KEY
from tenderlake.sources.messages import classify_messages
from tenderlake.sources.store import read_manifest, read_partitioned, replace_partitions, stage_once
from tenderlake.sources.topics import publish
from tenderlake.streaming.silver_stream import BATCH_FAILED, SilverStreamPaths, read_dead_letters, silver_rows_from_messages

APPLIED, SUPERSEDED, BAD = "applied", "superseded", "bad"
OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField(SILVER_KEY, T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_outcomes(spark: SparkSession, paths: SilverStreamPaths) -> DataFrame:
    """What became of each replayed message."""
    return read_partitioned(spark, paths.replayed, OUTCOME_SCHEMA)


def replay_dead_letters(spark: SparkSession, paths: SilverStreamPaths, run_time: dt.datetime | None = None) -> DataFrame:
    """Apply the messages of all failed batches to Silver, unless a newer version of their notice is there.

    Returns one row per dead letter with its ``outcome``. Bad messages stay dead letters, with their reason. The others are done: the
    outcomes are kept by batch, and a batch that has them is not replayed again. Applied rows go to the
    transformed topic, from which the Gold stream refreshes what they touch. A replay that stops half-way can be repeated.
    """
    letters = read_dead_letters(spark, paths.dead_letters)
    done = sorted(int(name.rsplit("=", 1)[1]) for name in read_manifest(spark, paths.replayed)[1])
    failed = [row[0] for row in letters.where(F.col("reason") == BATCH_FAILED).select("batch_id").distinct().collect() if row[0] not in done]
    if failed:
        waiting = letters.where(F.col("batch_id").isin(failed) & (F.col("reason") == BATCH_FAILED))
        # The same batches form the same replay, so that an attempt after a stop finds what the first one staged.
        replay_id = -1 - min(failed)
        work = f"{paths.work}/replay-{min(failed)}-{max(failed)}-{len(failed)}"
        good = classify_messages(waiting.drop("reason"))
        notice = F.col("record")["numeroControlePNCP"].alias(SILVER_KEY)
        offered = good.select("msg_offset", "published_at", "batch_id", notice)
        newest = offered.groupBy(SILVER_KEY).agg(F.max("msg_offset").alias("newest"))
        held = read_silver_table(spark, paths.silver, with_bookkeeping=True).select(SILVER_KEY, VERSION)
        newest = newest.join(held, SILVER_KEY, "left").select(SILVER_KEY, F.greatest("newest", VERSION).alias("newest"))
        outcome = F.when(F.col("msg_offset") == F.col("newest"), APPLIED).otherwise(SUPERSEDED)
        outcomes = offered.join(newest, SILVER_KEY).select("msg_offset", "published_at", SILVER_KEY, outcome.alias("outcome"), "batch_id")
        outcomes = stage_once(outcomes, f"{work}/outcomes")
        applied = outcomes.where(F.col("outcome") == APPLIED).select("msg_offset")
        rows = silver_rows_from_messages(good.join(applied, "msg_offset", "left_semi"), run_time or dt.datetime.now(dt.timezone.utc))
        result = merge_into_silver(spark, paths.silver, rows, work, version="msg_offset", log_path=f"{work}/change-log")
        headers = ("change", "old_uf", "old_dia", "old_ano", "old_mes")
        publish(transformed_message_values(result.change_log, headers), paths.transformed_topic, replay_id)
        replace_partitions(outcomes, paths.replayed, ["batch_id"], [(batch,) for batch in failed])
    bad = letters.where(F.col("reason") != BATCH_FAILED).select(
        "msg_offset", "published_at", F.lit(None).cast("string").alias(SILVER_KEY), F.lit(BAD).alias("outcome"), "batch_id"
    )
    return read_outcomes(spark, paths).unionByName(bad)
