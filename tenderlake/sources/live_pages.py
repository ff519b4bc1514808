"""Paging the live notice search for many scans at once, in two phases.

First every scan's page 1 is requested, which declares how many pages there are; then the remaining pages of all
scans are spread over the workers together. Both answers are written as a page log before anything reads them,
so later steps never ask the service again, and a run that stopped goes on with what it had logged.

A service is a function ``ask(request, attempt)`` returning the HTTP status (None for a timeout) and the body.
``request`` holds the columns of one requested page.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tenderlake.functions.dates import utc_wall_clock
from tenderlake.schemas import DEFAULT_MODALITY
from tenderlake.sources.pages import attempt_facts, page_status, pending_pages
from tenderlake.sources.search_api import BACKOFF_SECONDS, PAGE_LOG_SCHEMA, passing_failure, urllib_fetcher
from tenderlake.sources.store import stage_once

PAGE_SIZE = 50
Service = Callable[[dict, int], tuple[int | None, str | None]]


def http_service(base_url: str, timeout_seconds: float = 15.0) -> Service:
    """The notice search at ``base_url``."""

    def ask(request: dict, attempt: int) -> tuple[int | None, str | None]:
        params = {
            "dataInicial": request["data_inicial"],
            "dataFinal": request["data_final"],
            "codigoModalidadeContratacao": request["codigo_modalidade"],
            "pagina": request["pagina"],
            "tamanhoPagina": request["tamanho_pagina"],
        }
        if request["uf"]:
            params["uf"] = request["uf"]
        return urllib_fetcher(base_url, params, timeout_seconds)

    return ask


def with_recorded_answers(answers: DataFrame, attempts: int = 3) -> Callable[[DataFrame], DataFrame]:
    """Gives requested pages the answers recorded for them, for :func:`recorded_service`."""
    asked = answers.where(F.col("attempt").between(1, attempts)).groupBy("scan_id", "pagina", "attempt").agg(
        F.min_by(F.struct("http_status", "body"), "answer_id").alias("answer")
    )
    per_page = asked.groupBy("scan_id", "pagina").agg(F.collect_list(F.struct("attempt", "answer")).alias("recorded"))
    return lambda pages: pages.join(per_page, ["scan_id", "pagina"], "left")


def recorded_service(request: dict, attempt: int) -> tuple[int | None, str | None]:
    """Answers as recorded; an attempt without a record times out."""
    for known in request["recorded"] or ():
        if known["attempt"] == attempt:
            return known["answer"]["http_status"], known["answer"]["body"]
    return None, None


def resolved_requests(requests: DataFrame) -> DataFrame:
    """Search requests with their defaults filled in, and ``rejected`` where the day is no calendar date.

    No day means the UTC date of the request; no method, waivers; no state or an empty one, all states.
    """
    day = F.when(F.col("dia").isNull(), F.date_format(utc_wall_clock(F.col("requested_at")), "yyyyMMdd")).when(
        F.col("dia").rlike(r"^[0-9]{8}\z") & F.try_to_date("dia", "yyyyMMdd").isNotNull(), F.col("dia")
    )
    return requests.select(
        "scan_id",
        day.alias("data_inicial"),
        day.alias("data_final"),
        F.coalesce("codigo_modalidade", F.lit(DEFAULT_MODALITY)).cast("int").alias("codigo_modalidade"),
        F.when(F.col("uf") != "", F.upper("uf")).alias("uf"),
        F.coalesce("tamanho_pagina", F.lit(PAGE_SIZE)).cast("int").alias("tamanho_pagina"),
        day.isNull().alias("rejected"),
    )


def _request_pages(ask: Service, attempts: int, delay: float, backoff: tuple[float, ...]) -> Callable[[Iterator[Row]], Iterator[tuple]]:
    """Asks for one page after the other and passes each answer on, so a task never holds more than a few pages."""
    columns = PAGE_LOG_SCHEMA.fieldNames()

    def run(pages: Iterator[Row]) -> Iterator[tuple]:
        pause = 0.0
        for page in pages:
            request = page.asDict(recursive=True)
            for attempt in range(1, attempts + 1):
                time.sleep(pause)
                status, body = ask(request, attempt)
                answer = request | {
                    "page_fetch_id": (request["scan_id"] << 32) | (request["pagina"] << 4) | attempt,
                    "attempt": attempt, "http_status": status, "fetched_at": dt.datetime.now(dt.timezone.utc),
                    "body": None if status is None else body,
                }
                yield tuple(answer[name] for name in columns)
                if not passing_failure(status):
                    break
                pause = max(delay, backoff[min(attempt, len(backoff)) - 1])
            pause = delay

    return run


def fetch_page_log(
    requests: DataFrame,
    ask: Service,
    log_path: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda pages: pages,
    workers: int = 8,
    attempts: int = 3,
    delay_seconds: float = 1.5,
    backoff_seconds: tuple[float, ...] = BACKOFF_SECONDS,
) -> DataFrame:
    """Page every scan of ``requests`` (see :func:`resolved_requests`) and log each answer at ``log_path``.

    Timeouts, throttling and server errors are asked again, up to ``attempts`` times, after a growing pause; other
    bad answers stand. ``workers`` tasks ask at the same time, each waiting ``delay_seconds`` between requests, so the
    service sees at most ``workers / delay_seconds`` requests a second. A log that an earlier run completed at the same path is
    reused, phase by phase. ``prepare`` may add columns for ``ask`` to the requested pages.
    """
    fetch = _request_pages(ask, attempts, delay_seconds, backoff_seconds)

    def ask_for(pages: DataFrame, phase: str) -> DataFrame:
        # Rows of an RDD reach Python in batches of a few MB; Arrow batches count rows, however long their texts are.
        answers = prepare(pages).repartition(workers, "scan_id", "pagina").rdd.mapPartitions(fetch)
        return stage_once(pages.sparkSession.createDataFrame(answers, PAGE_LOG_SCHEMA, verifySchema=False), f"{log_path}/{phase}")

    wanted = requests.where(~F.col("rejected")).drop("rejected")
    first = ask_for(wanted.withColumn("pagina", F.lit(1)), "first-pages")
    answered = F.col("first_good")
    declared = page_status(attempt_facts(first)).where("has_good").select("scan_id", answered["total_paginas"].alias("last_page"))
    further = F.explode(F.sequence(F.lit(2), F.col("last_page").cast("int")))
    rest = wanted.join(declared.where("last_page >= 2"), "scan_id").select(*wanted.columns, further.alias("pagina"))
    return first.unionByName(ask_for(rest, "further-pages"))


def scan_outcomes(requests: DataFrame, log: DataFrame) -> DataFrame:
    """``scan_id`` and ``outcome`` of each request: rejected, incomplete (a page stayed bad) or done."""
    owed = pending_pages(log).select("scan_id").distinct().withColumn("owed", F.lit(True))
    outcome = F.when(F.col("rejected"), "rejected").when(F.col("owed"), "incomplete").otherwise("done")
    return requests.join(owed, "scan_id", "left").select("scan_id", outcome.alias("outcome"))
