"""Live paging of the notice search as a Spark Python data source.

The source emits one row per request attempt, in the same layout as a recorded
page log (``api_pages``), so :func:`tenderlake.sources.pages.paged_scan`,
``pending_pages`` and ``page_scan_audit`` apply unchanged to live scans.

Page 1 is fetched while planning (it declares the page count); pages 2..N are
split into ranges, one input partition each, fetched on executors. The number
of partitions and the delay between requests are options, since parallel
partitions multiply the request rate seen by the remote service.

Usage::

    spark.dataSource.register(NoticeSearchSource)
    log = (spark.read.format("notice_search")
           .option("base_url", "https://…/v1/contratacoes/publicacao")
           .option("data_inicial", "20261015").option("data_final", "20261015")
           .option("codigo_modalidade", "8").load())
    notices = paged_scan(log)

With the ``pages`` option (comma-separated page numbers, as listed by
``pending_pages``) a stopped or failed scan resumes by fetching only those pages.

``fetcher`` names an importable ``module:function`` taking (url, params, timeout)
and returning (status or None on timeout, body text); the default uses urllib.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

PAGE_LOG_SCHEMA = StructType(
    [
        StructField("page_fetch_id", LongType()),
        StructField("scan_id", LongType()),
        StructField("data_inicial", StringType()),
        StructField("data_final", StringType()),
        StructField("codigo_modalidade", IntegerType()),
        StructField("uf", StringType()),
        StructField("pagina", IntegerType()),
        StructField("tamanho_pagina", IntegerType()),
        StructField("attempt", IntegerType()),
        StructField("http_status", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)


def passing_failure(status: int | None) -> bool:
    """Whether an answer is worth another attempt: timeouts (no status), throttling and server errors."""
    return status is None or status == 429 or status >= 500


def good_answer(status: int | None, body: str | None) -> bool:
    """Whether an answer is a page: nothing found (204), or a JSON object that is not cut off."""
    if status == 204:
        return True
    try:
        return status == 200 and isinstance(json.loads(body or "null"), dict)
    except ValueError:
        return False


# Back-off before the second and third attempts, in seconds.
BACKOFF_SECONDS = (10.0, 20.0)


def urllib_fetcher(url: str, params: dict, timeout: float):
    """GET ``url`` with ``params``; (status, body), or (None, None) when the request timed out."""
    import socket
    import urllib.error
    import urllib.parse
    import urllib.request

    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, socket.timeout, TimeoutError):
        return None, None


class PageRange(InputPartition):
    def __init__(self, first: int, last: int, pages: list[int] | None = None):
        self.first = first
        self.last = last
        self.pages = pages if pages is not None else list(range(first, last + 1))


class PageFailed(RuntimeError):
    """A page stayed bad after every attempt."""


class NoticeSearchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.opt = options
        self.scan_id = int(options.get("scan_id", "0"))
        self.pages_per_partition = int(options.get("pages_per_partition", "20"))
        self.delay = float(options.get("delay_seconds", "1.5"))
        self.max_attempts = int(options.get("max_attempts", "3"))
        self.skip_bad_pages = options.get("skip_bad_pages", "false").lower() == "true"
        backoff = options.get("backoff_seconds")
        self.backoff = tuple(float(x) for x in backoff.split(",")) if backoff else BACKOFF_SECONDS
        self.timeout = float(options.get("timeout_seconds", "15"))
        self.first_page_rows = None

    # -- request plumbing -------------------------------------------------
    def _fetcher(self):
        name = self.opt.get("fetcher")
        if not name:
            return urllib_fetcher
        module, func = name.split(":")
        return getattr(importlib.import_module(module), func)

    def _params(self, page: int) -> dict:
        params = {
            "dataInicial": self.opt["data_inicial"],
            "dataFinal": self.opt.get("data_final", self.opt["data_inicial"]),
            "codigoModalidadeContratacao": int(self.opt.get("codigo_modalidade", "8")),
            "pagina": page,
            "tamanhoPagina": int(self.opt.get("tamanho_pagina", "50")),
        }
        if self.opt.get("uf"):
            params["uf"] = self.opt["uf"].upper()
        return params

    def _fetch_page(self, page: int) -> list[tuple]:
        """All attempts at one page: retry timeouts, 429 and 5xx; stop at the first other answer."""
        fetch = self._fetcher()
        rows = []
        for attempt in range(1, self.max_attempts + 1):
            status, body = fetch(self.opt.get("base_url", ""), self._params(page), self.timeout)
            now = dt.datetime.now(dt.timezone.utc)
            fetch_id = (self.scan_id << 32) | (page << 4) | attempt
            rows.append(
                (fetch_id, self.scan_id, self.opt["data_inicial"], self.opt.get("data_final", self.opt["data_inicial"]),
                 int(self.opt.get("codigo_modalidade", "8")), self.opt.get("uf"), page,
                 int(self.opt.get("tamanho_pagina", "50")), attempt, status, now, body)
            )
            if not passing_failure(status):
                break
            if attempt < self.max_attempts:
                time.sleep(self.backoff[min(attempt - 1, len(self.backoff) - 1)])
        if not good_answer(rows[-1][9], rows[-1][11]) and not self.skip_bad_pages:
            raise PageFailed(f"page {page} of scan {self.scan_id} failed after {len(rows)} attempts")
        return rows

    # -- planning and reading ---------------------------------------------
    def partitions(self):
        if self.opt.get("pages"):
            # Resuming a scan: fetch only the pages it still owes (see pending_pages).
            owed = sorted({int(p) for p in self.opt["pages"].split(",") if p.strip()})
            n = self.pages_per_partition
            return [PageRange(chunk[0], chunk[-1], chunk) for chunk in (owed[i : i + n] for i in range(0, len(owed), n))]
        self.first_page_rows = self._fetch_page(1)
        total = 1
        last = self.first_page_rows[-1]
        if last[9] == 200 and last[11]:
            try:
                env = json.loads(last[11])
                if isinstance(env, dict) and env.get("totalPaginas") is not None:
                    total = int(env["totalPaginas"])
            except (ValueError, TypeError):
                total = 1
        parts = [PageRange(1, 1)]
        for first in range(2, total + 1, self.pages_per_partition):
            parts.append(PageRange(first, min(total, first + self.pages_per_partition - 1)))
        return parts

    def read(self, partition: PageRange):
        if partition.first == 1 and partition.last == 1 and self.first_page_rows is not None:
            yield from self.first_page_rows
            return
        for i, page in enumerate(partition.pages):
            if i:
                time.sleep(self.delay)
            yield from self._fetch_page(page)


class NoticeSearchSource(DataSource):
    """``spark.read.format("notice_search")``: live paging of the notice search as a page log."""

    @classmethod
    def name(cls):
        return "notice_search"

    def schema(self):
        return PAGE_LOG_SCHEMA

    def reader(self, schema):
        return NoticeSearchReader(self.options)
