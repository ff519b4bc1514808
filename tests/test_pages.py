"""Page-response jobs against a plain-Python reading of the same responses."""

import json

import pandas as pd
import pytest

from conftest import sf_dir
from tenderlake.plans import page_reports


def _good(row):
    if row.http_status != 200 or row.body is None:
        return None
    try:
        obj = json.loads(row.body)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _brute(d):
    pages = pd.read_parquet(f"{d}/api_pages.parquet")
    pages["env"] = [_good(r) for r in pages.itertuples()]
    scans = {}
    for scan_id, grp in pages.groupby("scan_id"):
        by_page = {}
        for r in grp.sort_values(["attempt", "fetched_at", "page_fetch_id"]).itertuples():
            by_page.setdefault(r.pagina, []).append(r)
        scans[scan_id] = by_page
    return pages, scans


def _first_good(attempts):
    for r in attempts:
        if r.env is not None:
            return r
    return None


def _records(env):
    data = env.get("data")
    return data if isinstance(data, list) else []


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_paged_scan_matches_brute_force(spark, sf):
    d = sf_dir(sf)
    _, scans = _brute(d)
    want = []
    for scan_id, by_page in scans.items():
        p1 = _first_good(by_page.get(1, []))
        if p1 is None or not _records(p1.env):
            continue
        total = p1.env.get("totalPaginas", 1)
        n = 1 if total is None else int(total)
        chosen = [_first_good(by_page.get(p, [])) for p in range(1, n + 1)]
        if any(c is None for c in chosen):
            continue
        for p, c in zip(range(1, n + 1), chosen):
            for i, rec in enumerate(_records(c.env)):
                want.append((scan_id, p, i, rec.get("numeroControlePNCP") if isinstance(rec, dict) else None,
                             json.dumps(rec, sort_keys=True)))
    got = [
        (r.scan_id, r.pagina, r.posicao, r.numero_controle_pncp, json.dumps(json.loads(r.record), sort_keys=True))
        for r in page_reports.paged_scan(spark, d).collect()
    ]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_pending_pages_and_audit_match_brute_force(spark, sf):
    d = sf_dir(sf)
    _, scans = _brute(d)
    want_pending, want_audit = [], {}
    for scan_id, by_page in scans.items():
        p1 = _first_good(by_page.get(1, []))
        only_204 = bool(by_page.get(1)) and all(r.http_status == 204 for r in by_page.get(1, []))
        if p1 is not None:
            total = p1.env.get("totalPaginas", 1)
            n = 1 if total is None else int(total)
            owed = [p for p in range(1, n + 1) if _first_good(by_page.get(p, [])) is None]
        else:
            owed = [] if only_204 else [1]
        for p in owed:
            want_pending.append((scan_id, p, len(by_page.get(p, []))))
        good_pages = [p for p, a in by_page.items() if _first_good(a) is not None]
        bad_pages = [p for p, a in by_page.items() if _first_good(a) is None]
        received = sum(len(_records(_first_good(by_page[p]).env)) for p in good_pages)
        failed = sum(1 for a in by_page.values() for r in a if r.env is None)
        tp = p1.env.get("totalPaginas") if p1 is not None else None
        tr = p1.env.get("totalRegistros") if p1 is not None else None
        complete = (only_204 and p1 is None) or (
            tp is not None and len(good_pages) == tp and not bad_pages and received == tr
        )
        want_audit[scan_id] = (tp, tr, len(good_pages), len(bad_pages), received, failed, bool(complete))
    got_pending = [(r.scan_id, r.pagina, r.attempts) for r in page_reports.pending_pages(spark, d).collect()]
    assert sorted(got_pending) == sorted(want_pending)
    got_audit = {
        r.scan_id: (r.total_paginas, r.total_registros, r.pages_ok, r.pages_bad, r.records_received,
                    r.failed_attempts, r.complete)
        for r in page_reports.page_scan_audit(spark, d).collect()
    }
    assert got_audit == want_audit


def test_page_unnest_counts_every_good_body(spark):
    d = sf_dir("sf0.01")
    pages, _ = _brute(d)
    want = sum(len(_records(e)) for e in pages["env"] if e is not None)
    assert page_reports.page_unnest(spark, d).count() == want
