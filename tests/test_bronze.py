"""Raw-store jobs against a plain-Python reading of the same documents."""

import json
import math

import pandas as pd
import pytest

from conftest import sf_dir
from tenderlake.plans import bronze_reports, run_reports
from tenderlake.sources.tables import read_table
from helpers import assert_same_rows


def _obj(text):
    try:
        o = json.loads(text)
    except (ValueError, TypeError):
        return None
    return o if isinstance(o, dict) else None


def _canon(obj):
    return json.dumps(obj, sort_keys=True, ensure_ascii=False)


@pytest.mark.parametrize("sf", ["odd"])
def test_bronze_upsert_matches_dictionary_updates(spark, sf):
    d = sf_dir(sf)
    store = pd.read_parquet(f"{d}/bronze_store.parquet")
    msgs = pd.read_parquet(f"{d}/notice_messages.parquet").sort_values("msg_offset")
    docs = {k: _obj(p) for k, p in zip(store.doc_key, store.payload)}
    raw_text = dict(zip(store.doc_key, store.payload))
    for v in msgs.msg_value:
        o = _obj(v)
        if o is None:
            continue
        key = o.get("numeroControlePNCP")
        if not isinstance(key, str) or not key.strip():
            continue
        doc = dict(docs.get(key) or {})
        doc.update(o)
        docs[key] = doc
        raw_text.pop(key, None)
    got = {r.doc_key: r.payload for r in bronze_reports.bronze_upsert(spark, d).collect()}
    assert set(got) == set(docs)
    for k, want in docs.items():
        if k in raw_text:  # never received: stored text unchanged
            assert got[k] == raw_text[k]
        else:
            assert _canon(json.loads(got[k])) == _canon(want), k


def test_payload_field_profile_matches_python(spark):
    d = sf_dir("odd")
    store = pd.read_parquet(f"{d}/bronze_store.parquet")
    parsed = [o for o in (_obj(p) for p in store.payload) if o is not None]
    fields = {}
    for o in parsed:
        for k, v in o.items():
            present, null = fields.get(k, (0, 0))
            fields[k] = (present + 1, null + (v is None))
    want = {k: (p, n, len(parsed) - p) for k, (p, n) in fields.items()}
    got = {
        r.field: (r.docs_present, r.docs_null, r.docs_absent)
        for r in bronze_reports.payload_field_profile(spark, d).collect()
    }
    assert got == want


def test_silver_from_bronze_reads_every_object(spark):
    d = sf_dir("odd")
    store = pd.read_parquet(f"{d}/bronze_store.parquet")
    n_objects = sum(_obj(p) is not None for p in store.payload)
    df = bronze_reports.silver_from_bronze(spark, d)
    assert df.count() == n_objects
    assert df.select("numero_controle_pncp").distinct().count() == n_objects


def test_layer_reconcile_statuses(spark):
    d = sf_dir("odd")
    rows = bronze_reports.layer_reconcile(spark, d).collect()
    assert {r.status for r in rows} <= {"only_bronze", "only_silver", "differs"}
    for r in rows:
        if r.status == "differs":
            assert r.differing_columns and list(r.differing_columns) == sorted(r.differing_columns)
        else:
            assert list(r.differing_columns) == []


def test_json_array_round_trip(spark):
    d = sf_dir("odd")
    got = run_reports.json_array_scan(spark, d)
    want = read_table(spark, d, "notice_records")
    from pyspark.sql import functions as F

    want = want.select(
        *[F.when(~F.isnan(c), F.col(c)).alias(c) if t == "double" else F.col(c) for c, t in want.dtypes]
    )
    assert_same_rows(got, want)


def test_json_array_reader_rejects_other_files(spark):
    from tenderlake.schemas import RAW_BATCH_SCHEMA
    from tenderlake.session import new_run_folder
    from tenderlake.sources.json_files import read_json_arrays

    folder = new_run_folder(spark, "not-arrays")
    # A made-up file holding one object instead of an array of objects.
    spark.createDataFrame([('{"arrival_seq": 1}',)], "value string").coalesce(1).write.text(folder)
    with pytest.raises(Exception):
        read_json_arrays(spark, folder, RAW_BATCH_SCHEMA).collect()
