"""Partitioned Parquet tables whose changes take effect in one step.

A table is a folder of versions and a log of manifests. A write puts its files into a version folder of its own, which
nothing reads yet. Then a small manifest, listing the version that holds each partition, is put in place by one
rename. So a run that dies at any point leaves the table as it was, and readers never see half a merge. A merge
rewrites only the partitions (publication months, days) that it touches; the others keep their files.

Files of earlier versions stay, so readers that have begun can finish; ``unused_folders`` lists what may be removed once none do.

On a catalog with ``MERGE INTO`` support (Delta, Iceberg) the same merges would
be one statement; plain Parquet keeps the jobs portable.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFESTS = "_manifests"
VERSION_FOLDER = "version"
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def cluster_for_write(df: DataFrame, partition_cols: list[str], small: bool = False) -> DataFrame:
    """Group rows by partition value before a partitioned write.

    Large tables use the ``rebalance`` hint: AQE sizes the write tasks, splitting a
    partition value with very many rows over several tasks and files. Small tables
    with many partition values (Gold: one per day) are spread over the session's
    shuffle partitions, so their many small files are written in parallel.
    """
    if not partition_cols:
        return df
    if small:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(n, *partition_cols)
    return df.hint("rebalance", *partition_cols)


class ConcurrentCommit(RuntimeError):
    """Another run has changed the table since this one read it."""


def _files(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def read_manifest(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """The number of the table's last commit (0 for a new table), and the version folder of each partition."""
    fs, folder = _files(spark, f"{path}/{MANIFESTS}")
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    number = max((int(name) for name in names if name.isdigit()), default=0)
    if not number:
        return 0, {}
    stream = fs.open(_files(spark, f"{path}/{MANIFESTS}/{number:012d}")[1])
    try:
        return number, json.loads(stream.readAllBytes().decode())
    finally:
        stream.close()


def _commit(spark: SparkSession, path: str, number: int, partitions: dict[str, str]) -> None:
    """Put manifest ``number`` in place; fails where another run has done so."""
    fs, draft = _files(spark, f"{path}/{MANIFESTS}/_{uuid.uuid4().hex}")
    target = _files(spark, f"{path}/{MANIFESTS}/{number:012d}")[1]
    stream = fs.create(draft, False)
    stream.writeBytes(json.dumps(partitions, sort_keys=True))
    stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        fs.delete(draft, False)
        raise ConcurrentCommit(f"commit {number} of {path} was made by another run")


def _write_version(df: DataFrame, path: str, partition_cols: list[str], small: bool) -> dict[str, str]:
    """Write ``df`` as a version folder; the partitions that it holds, each with the folder."""
    folder = f"{VERSION_FOLDER}={uuid.uuid4().hex[:12]}"
    cluster_for_write(df, partition_cols, small).write.partitionBy(*partition_cols).parquet(f"{path}/{folder}")
    fs, held = _files(df.sparkSession, f"{path}/{folder}/" + "/".join(f"{c}=*" for c in partition_cols))
    names = [str(status.getPath()).split(f"{folder}/", 1)[1] for status in fs.globStatus(held) or []]
    return dict.fromkeys(names, folder)


def write_table(df: DataFrame, path: str, partition_cols: list[str], small: bool = False) -> None:
    """Write a whole table, replacing what it held."""
    spark = df.sparkSession
    number, _ = read_manifest(spark, path)
    _commit(spark, path, number + 1, _write_version(df, path, partition_cols, small))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table as of its last commit, with its declared schema (partition columns included)."""
    _, partitions = read_manifest(spark, path)
    if not partitions:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/{version}/{partition}" for partition, version in partitions.items()]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of partitions that the last commit no longer refers to."""
    _, partitions = read_manifest(spark, path)
    depth = next(iter(partitions), "").count("/") + 1
    fs, written = _files(spark, f"{path}/{VERSION_FOLDER}=*" + "/*=*" * depth)
    used = {f"{version}/{partition}" for partition, version in partitions.items()}
    found = [str(status.getPath()) for status in fs.globStatus(written) or []]
    return sorted(folder for folder in found if f"{VERSION_FOLDER}={folder.rsplit(f'/{VERSION_FOLDER}=', 1)[1]}" not in used)


def _partition_dir(cols: list[str], values: tuple) -> str:
    parts = []
    for c, v in zip(cols, values):
        text = DEFAULT_PARTITION if v is None else quote(str(v), safe=" -_.:")
        parts.append(f"{c}={text}")
    return "/".join(parts)


def stage(df: DataFrame, work_root: str, label: str) -> tuple[DataFrame, str]:
    """Materialise ``df`` under the shared work folder and return a DataFrame reading it.

    This cuts the lineage (a retry after an executor loss re-reads the staged
    files instead of recomputing the merge) and lets a later write replace the
    very partitions the merge read.
    """
    path = f"{work_root}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path), path


def stage_once(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` at ``path``, or read what a complete earlier attempt left there.

    For results that a replay could not compute again, because the job has since changed its inputs.
    """
    spark = df.sparkSession
    fs, marker = _files(spark, f"{path}/_SUCCESS")
    if not fs.exists(marker):
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def replace_partitions(
    rows: DataFrame, path: str, partition_cols: list[str], touched: list[tuple], small: bool = False
) -> None:
    """Replace exactly the ``touched`` partitions of the table at ``path`` with ``rows``, all at once.

    ``rows`` must hold the complete new content of every touched partition and nothing outside them; it may read the
    table itself. A touched partition without rows disappears.
    """
    spark = rows.sparkSession
    number, partitions = read_manifest(spark, path)
    written = _write_version(rows, path, partition_cols, small)
    gone = {_partition_dir(partition_cols, values) for values in touched}
    _commit(spark, path, number + 1, {name: v for name, v in partitions.items() if name not in gone} | written)


def discard_staged(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that :func:`stage` created earlier in the same run."""
    fs, jpath = _files(spark, path)
    fs.delete(jpath, True)


def partitions_holding(table: DataFrame, keys: DataFrame, key: str, partition_col: str) -> list:
    """The values of ``partition_col`` under which ``table`` holds any of ``keys`` (null matches null).

    Reads only these two columns of the whole table; wide rows can then be read from the partitions found.
    """
    wanted = keys.select(F.col(key).alias("_wanted"))
    found = table.select(key, partition_col).join(wanted, F.col(key).eqNullSafe(F.col("_wanted")), "left_semi")
    return [r[0] for r in found.select(partition_col).distinct().collect()]
