"""Jobs over run requests and file round trips of raw batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderlake.functions.dates import collection_window as window_of
from tenderlake.schemas import RAW_BATCH_SCHEMA
from tenderlake.session import new_run_folder
from tenderlake.sources.json_files import read_json_arrays, write_json_arrays
from tenderlake.sources.tables import read_table


def collection_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-day collection window each run request resolves to, or its rejection."""
    req = read_table(spark, data_dir, "run_params")
    return req.select("run_id", window_of("ano", "mes", "dia", "requested_at").alias("w")).select(
        "run_id", "w.data_inicial", "w.data_final", "w.status"
    )


def json_array_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A raw batch written as JSON-array files and read back with the declared schema."""
    path = f"{new_run_folder(spark, 'json-arrays')}/records"
    write_json_arrays(read_table(spark, data_dir, "notice_records").select(*RAW_BATCH_SCHEMA.fieldNames()), path)
    return read_json_arrays(spark, path, RAW_BATCH_SCHEMA)
