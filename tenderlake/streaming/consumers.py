"""Consumer groups on the raw topic, and a running approximate-distinct aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.dates import year_month
from tenderlake.session import new_run_folder
from tenderlake.sources import messages as msg
from tenderlake.sources.topics import RAW_MESSAGE_SCHEMA, read_topic_stream


def messages_after(messages: DataFrame, position: int | None) -> DataFrame:
    """Messages past a group's committed offset (all of them for a group that never ran)."""
    return messages if position is None else messages.where(F.col("msg_offset") > F.lit(position))


def drain(
    spark: SparkSession, topic_path: str, group_root: str, consume, max_files_per_trigger: int | None = None,
    start_after: int | None = None,
) -> int:
    """Hand every message the group has not seen to ``consume(df, batch_id)``, then stop.

    The group's position lives in its checkpoint under ``group_root`` and moves
    only after ``consume`` returns, so a failed run is replayed by the next one.
    ``start_after`` is a committed offset carried over from elsewhere: messages
    at or before it are skipped. Returns the number of micro-batches processed
    (0 when nothing was new).
    """
    batches = []

    def body(df: DataFrame, batch_id: int) -> None:
        df = messages_after(df, start_after)
        if df.isEmpty():
            return
        consume(df, batch_id)
        batches.append(batch_id)

    stream = read_topic_stream(spark, topic_path, RAW_MESSAGE_SCHEMA, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(body)
        .option("checkpointLocation", f"{group_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return len(batches)


def copy_to(path: str):
    """A consumer that appends each batch to a Parquet folder, idempotently per batch id."""

    def consume(df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("_batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch")
            .parquet(path)
        )

    return consume


def incremental_drain(
    spark: SparkSession, data_dir: str, group: str = "reader", position: int | None = None
) -> DataFrame:
    """What a consumer group reads from the raw topic: everything past ``position`` (all when None)."""
    root = new_run_folder(spark, f"drain-{group}")
    out = f"{root}/received"
    drain(spark, f"{data_dir.rstrip('/')}/notice_messages.parquet", root, copy_to(out), start_after=position)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(out)
    if not jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        return spark.createDataFrame([], RAW_MESSAGE_SCHEMA)
    return spark.read.schema(RAW_MESSAGE_SCHEMA).parquet(out).select(
        "msg_offset", "partition_id", "msg_key", "msg_value", "published_at"
    )


def _keyed_agencies(messages: DataFrame) -> DataFrame:
    classified = msg.classify_messages(messages).where(F.col("reason").isNull())
    rec = F.col("record")
    ano, mes = year_month(rec["anoCompra"], rec["dataPublicacaoPncp"])
    return classified.select(
        rec["unidadeOrgao"]["ufSigla"].alias("uf"), ano.alias("ano"), mes.alias("mes"),
        rec["orgaoEntidade"]["cnpj"].alias("cnpj"),
    )


# HyperLogLog sketch size: 2^14 registers, about 0.8% relative standard error.
SKETCH_LG_K = 14
_KEYS = ["uf", "ano", "mes"]


def _latest_state(spark: SparkSession, state_root: str, before: int) -> DataFrame | None:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(state_root)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    ids = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch=") and int(name[6:]) < before:
            ids.append(int(name[6:]))
    return spark.read.parquet(f"{state_root}/batch={max(ids)}") if ids else None


def run_agencies_by_month(
    spark: SparkSession, topic_path: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running per (uf, ano, mes): exact message count and a mergeable HLL sketch of agencies.

    Each micro-batch sketches its own messages, unions them with the state left
    by the previous batch and writes the new state under its batch id, so a
    replayed batch rewrites the same state and restarts continue from the last
    committed one. Sketches merge exactly, so the estimate does not depend on
    how the stream is split. Returns the estimates after draining the topic.
    """
    state_root = f"{root}/state"

    def body(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        batch = _keyed_agencies(df).groupBy(*_KEYS).agg(
            F.count(F.lit(1)).alias("messages"), F.hll_sketch_agg("cnpj", SKETCH_LG_K).alias("sketch")
        )
        previous = _latest_state(spark, state_root, batch_id)
        merged = batch if previous is None else batch.unionByName(previous)
        state = merged.groupBy(*_KEYS).agg(
            F.sum("messages").alias("messages"), F.hll_union_agg("sketch", True).alias("sketch")
        )
        state.write.mode("overwrite").parquet(f"{state_root}/batch={batch_id}")

    stream = read_topic_stream(spark, topic_path, RAW_MESSAGE_SCHEMA, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(body)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = _latest_state(spark, state_root, 1 << 62)
    if latest is None:
        return spark.createDataFrame([], "uf string, ano int, mes int, messages bigint, agencias_aprox bigint")
    return latest.select(
        *_KEYS, F.col("messages").cast("long"), F.hll_sketch_estimate("sketch").alias("agencias_aprox")
    )


def agencies_by_month_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct agencies per state, purchase year and publication month, kept by a stream."""
    root = new_run_folder(spark, "agencies-by-month")
    return run_agencies_by_month(spark, f"{data_dir.rstrip('/')}/notice_messages.parquet", root)
