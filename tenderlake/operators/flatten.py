"""Flattening raw notices into the Silver columns, and the per-row stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.numbers import nan_to_null
from tenderlake.functions.text import classify_sector
from tenderlake.schemas import FLAT_FIELDS, SECTOR_FALLBACK, SECTOR_RULES, SILVER_SCHEMA


def flat_columns(prefix: str | None = None) -> list[Column]:
    """The thirteen Silver columns read from raw notice fields (optionally inside a struct).

    A null parent struct gives nulls; NaN values become null.
    """
    cols = []
    types = {f.name: f.dataType for f in SILVER_SCHEMA.fields}
    for path, name in FLAT_FIELDS:
        c = F.col(f"{prefix}.{path}" if prefix else path).cast(types[name])
        if name == "valor_total_estimado":
            c = nan_to_null(c)
        cols.append(c.alias(name))
    return cols


def flatten_select(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pick and rename the thirteen raw fields kept by the Silver table; ``keep`` columns lead."""
    return raw.select(*[F.col(k) for k in keep], *flat_columns())


def with_sector(flat: DataFrame, rules=SECTOR_RULES, fallback: str = SECTOR_FALLBACK) -> DataFrame:
    """Add ``ramo_mei``: the first sector rule matching the description."""
    return flat.withColumn("ramo_mei", classify_sector("objeto_compra", rules, fallback))


def resolve_run_time(run_time: dt.datetime | None = None) -> dt.datetime:
    """The processing time of a run, read once (UTC now when not given)."""
    if run_time is None:
        return dt.datetime.now(dt.timezone.utc)
    if run_time.tzinfo is None:
        return run_time.replace(tzinfo=dt.timezone.utc)
    return run_time


def run_time_literal(run_time: dt.datetime | None) -> Column:
    """The run time as a timestamp literal, identical on every row of the batch."""
    ts = resolve_run_time(run_time)
    micros = int(ts.timestamp()) * 1_000_000 + ts.microsecond
    return F.timestamp_micros(F.lit(micros))


def with_collected_at(df: DataFrame, run_time: dt.datetime | None = None, column: str = "data_coleta") -> DataFrame:
    """Stamp every row with the one processing time of the batch."""
    return df.withColumn(column, run_time_literal(run_time))


def with_period(
    df: DataFrame, period_start: str, period_end: str, run_time: dt.datetime | None = None
) -> DataFrame:
    """Label rows with the run's period and update time; nothing is filtered."""
    return df.withColumns(
        {
            "periodo_inicio": F.lit(period_start),
            "periodo_fim": F.lit(period_end),
            "data_atualizacao": run_time_literal(run_time),
        }
    )
