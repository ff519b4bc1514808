"""Raw notices as files each holding one JSON array of nested records."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlake.functions.numbers import nan_to_null

# Timestamps keep their microseconds in the text.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}
ROWS_PER_FILE = 20_000


def _nan_free(df: DataFrame) -> DataFrame:
    return df.select(
        *[nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name) for f in df.schema.fields]
    )


def write_json_arrays(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Write rows as UTF-8 files, each one JSON array of objects; returns the file count.

    Rows are spread over buckets of about ``rows_per_file`` rows by a hash of
    their position in the scan (not of their content, so many identical rows do
    not pile into one bucket); each bucket is rendered by one task into one file.
    """
    n_files = max(1, math.ceil(df.count() / rows_per_file))
    lines = _nan_free(df).select(
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_files)).alias("bucket"),
        F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("obj"),
    )
    arrays = lines.groupBy("bucket").agg(
        F.concat(F.lit("["), F.array_join(F.collect_list("obj"), ","), F.lit("]")).alias("value")
    )
    arrays.repartition("bucket").write.mode("overwrite").partitionBy("bucket").text(path)
    return n_files


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files each holding one JSON array of records; a file that is not one fails the read.

    Each file is read whole as UTF-8 text (one task per file, as a multi-line
    JSON reader would), checked to be an array, and parsed with the declared
    schema; malformed text fails the read too.
    """
    files = (
        spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").option("encoding", "UTF-8").text(path)
    )
    is_array = F.ltrim(F.col("value")).startswith("[")
    checked = F.when(is_array, F.col("value")).otherwise(
        F.raise_error(F.concat(F.lit("not a JSON array: "), F.substring(F.col("value"), 1, 80)))
    )
    records = F.from_json(checked, T.ArrayType(schema), {**JSON_OPTIONS, "mode": "FAILFAST"})
    return files.select(F.explode(records).alias("r")).select("r.*")
