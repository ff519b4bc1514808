"""Live collection: search requests in, all three layers up to date, each page fetched once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.plans.medallion import DayReport, PipelinePaths, ingest_pages, run_streams, seed
from tenderlake.plans.silver_table import read_silver_table
from tenderlake.session import new_run_folder
from tenderlake.sources.live_pages import (
    Service,
    fetch_page_log,
    recorded_service,
    resolved_requests,
    scan_outcomes,
    with_recorded_answers,
)
from tenderlake.sources.store import stage_once
from tenderlake.sources.tables import read_table

SCAN_ORDER = ("scan_id", "pagina", "posicao")


class ScansFailed(RuntimeError):
    """Some requested searches were rejected or could not be read completely."""


def collect_live(
    spark: SparkSession,
    requests: DataFrame,
    ask: Service,
    paths: PipelinePaths,
    run_id: str,
    skip_failed: bool = False,
    run_time: dt.datetime | None = None,
    **paging,
) -> DayReport:
    """Fetch the requested searches and carry their notices through the raw store, Silver and Gold.

    The requests are resolved once and kept with the page log under ``run_id``; every later step reads the log. A run that
    stopped and is started again with the same ``run_id`` asks only for what its log lacks. The outcome of
    each scan is stored beside the log. Rejected and incomplete scans stop the run before any table changes, unless
    ``skip_failed``: then they add nothing. ``paging`` goes to ``fetch_page_log``.
    """
    folder = f"{paths.root}/collections/{run_id}"
    resolved = stage_once(resolved_requests(requests), f"{folder}/requests")
    log = fetch_page_log(resolved, ask, f"{folder}/pages", **paging)
    outcomes = scan_outcomes(resolved, log)
    outcomes.write.mode("overwrite").parquet(f"{folder}/outcomes")
    failed = spark.read.parquet(f"{folder}/outcomes").where("outcome <> 'done'")
    if not skip_failed and not failed.isEmpty():
        examples = ", ".join(f"{row.scan_id} {row.outcome}" for row in failed.orderBy("scan_id").limit(10).collect())
        raise ScansFailed(f"scans not collected: {examples}; see {folder}/outcomes")
    report = ingest_pages(spark, log, paths, run_id, SCAN_ORDER)
    if report.received:
        run_streams(spark, paths, run_time)
    return report


def collect_day(
    spark: SparkSession, day: str, ask: Service, paths: PipelinePaths, run_id: str, modality: int, state: str | None = None, **settings
) -> DayReport:
    """``collect_live`` for one day, method and state (or all states)."""
    request = [(0, day, modality, state, None, dt.datetime.now(dt.timezone.utc))]
    schema = "scan_id long, dia string, codigo_modalidade int, uf string, tamanho_pagina int, requested_at timestamp"
    return collect_live(spark, spark.createDataFrame(request, schema), ask, paths, run_id, **settings)


def _recorded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    return read_table(spark, data_dir, "search_requests"), with_recorded_answers(read_table(spark, data_dir, "search_answers"))


def live_page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page log of all stored search requests, with the recorded search service answering."""
    requests, prepare = _recorded(spark, data_dir)
    folder = new_run_folder(spark, "live-pages")
    return fetch_page_log(resolved_requests(requests), recorded_service, folder, prepare, delay_seconds=0, backoff_seconds=(0,))


def live_collection_run(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The Silver table after collecting all stored search requests from the recorded search service."""
    requests, prepare = _recorded(spark, data_dir)
    paths = PipelinePaths(new_run_folder(spark, "live-collection"))
    seed(spark, data_dir, paths)
    collect_live(
        spark, requests, recorded_service, paths, "first", skip_failed=True, run_time=run_time,
        prepare=prepare, delay_seconds=0, backoff_seconds=(0,),
    )
    return read_silver_table(spark, paths.silver_stream.silver)
