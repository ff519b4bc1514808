"""Live paging and collection against plain Python over the recorded search service."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from helpers import assert_same_rows
from tenderlake.plans import live_collection
from tenderlake.schemas import SILVER_COLUMNS
from tenderlake.session import new_run_folder
from tenderlake.sources.live_pages import fetch_page_log, recorded_service, resolved_requests, with_recorded_answers
from tenderlake.sources.tables import read_table

TIME = dt.datetime(2027, 1, 2, 6, tzinfo=dt.timezone.utc)
NO_TIME = [c for c in SILVER_COLUMNS if c != "data_coleta"]


def _page(status, body):
    """The envelope of a good answer, else None."""
    try:
        page = json.loads(body) if status == 200 else None
    except ValueError:
        return None
    return page if isinstance(page, dict) else None


def expected_log(requests, answers):
    known = {}
    for a in sorted(answers, key=lambda a: -a.answer_id):
        known[a.scan_id, a.pagina, a.attempt] = (a.http_status, a.body)
    for r in requests:
        day = r.requested_at.astimezone(dt.timezone.utc).strftime("%Y%m%d") if r.dia is None else r.dia
        try:
            if not re.fullmatch("[0-9]{8}", day):
                continue
            dt.datetime.strptime(day, "%Y%m%d")
        except ValueError:
            continue
        request = (day, day, r.codigo_modalidade or 8, (r.uf or "").upper() or None, r.tamanho_pagina or 50)
        page, last = 1, 1
        while page <= last:
            for attempt in (1, 2, 3):
                status, body = known.get((r.scan_id, page, attempt), (None, None))
                yield (r.scan_id, *request, page, attempt, status, body if status else None)
                if status is not None and status != 429 and status < 500:
                    break
            found = _page(status, body)
            if page == 1 and found:
                last = int(found.get("totalPaginas") or 1)
            page += 1


def recorded(spark, folder):
    return read_table(spark, folder, "search_requests"), read_table(spark, folder, "search_answers")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_page_log_equals_asking_page_by_page(spark, sf):
    requests, answers = recorded(spark, sf_dir(sf))
    log = live_collection.live_page_fetch(spark, sf_dir(sf))
    columns = ["scan_id", "data_inicial", "data_final", "codigo_modalidade", "uf", "tamanho_pagina", "pagina", "attempt", "http_status", "body"]
    got = sorted((tuple(row) for row in log.select(*columns).collect()), key=str)
    assert got == sorted(expected_log(requests.collect(), answers.collect()), key=str)
    assert log.select("page_fetch_id").distinct().count() == len(got)


def test_a_stopped_run_asks_only_for_what_its_log_lacks(spark):
    requests, answers = recorded(spark, sf_dir("sf0.01"))
    folder = new_run_folder(spark, "resumed-pages")

    def refuse_further_pages(request, attempt):
        if request["pagina"] > 1:
            raise ConnectionError("made up for the test: the run stops here")
        return recorded_service(request, attempt)

    def refuse_first_pages(request, attempt):
        assert request["pagina"] > 1
        return recorded_service(request, attempt)

    settings = {"prepare": with_recorded_answers(answers), "delay_seconds": 0, "backoff_seconds": (0,)}
    with pytest.raises(Exception, match="the run stops here"):
        fetch_page_log(resolved_requests(requests), refuse_further_pages, folder, **settings)
    log = fetch_page_log(resolved_requests(requests), refuse_first_pages, folder, workers=3, **settings)
    whole = live_collection.live_page_fetch(spark, sf_dir("sf0.01"))
    assert_same_rows(log, whole, [c for c in whole.columns if c != "fetched_at"])


def test_a_worker_holds_few_pages_at_a_time(spark):
    """Made-up long answers pass through one task, which notes its own memory in MB at each request."""
    day = dt.datetime(2027, 1, 2, tzinfo=dt.timezone.utc)
    requests = resolved_requests(spark.range(200).select(
        F.col("id").alias("scan_id"), F.lit("20270102").alias("dia"), F.lit(8).alias("codigo_modalidade"),
        F.lit(None).cast("string").alias("uf"), F.lit(50).alias("tamanho_pagina"), F.lit(day).alias("requested_at"),
    ))

    def memory_in_use(request, attempt):
        with open("/proc/self/statm") as statm:
            return 404, str(int(statm.read().split()[1]) * 4096 // 2**20)

    # One character outside the basic plane makes Python keep four bytes for each character of a text.
    long_text = F.concat(F.lit("\U0001f4c4"), F.repeat(F.lit("x"), F.lit(2**20)))
    log = fetch_page_log(
        requests, memory_in_use, new_run_folder(spark, "long-pages"), lambda pages: pages.withColumn("answer", long_text),
        workers=1, delay_seconds=0,
    )
    most = log.agg(F.count("*").alias("pages"), F.max(F.col("body").cast("int")).alias("mb")).first()
    assert most.pages == 200 and most.mb < 350
