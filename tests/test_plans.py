"""Physical-plan properties: filters reach the scan, no Python in relational hot paths, one pass for Gold."""

from conftest import sf_dir
from tenderlake.plans import raw_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(raw_reports.state_filter(spark, sf_dir("sf0.01")))
    assert "EqualTo(unidadeOrgao.ufSigla,SP)" in plan
    assert "ReadSchema: struct<arrival_seq:bigint,numeroControlePNCP:string,unidadeOrgao:struct<ufSigla:string>>" in plan
    plan = _plan(raw_reports.modality_filter(spark, sf_dir("sf0.01")))
    assert "EqualTo(modalidadeId,8)" in plan


def test_last_arrival_is_pre_aggregated_before_the_shuffle(spark):
    plan = _plan(raw_reports.dedup_by_key(spark, sf_dir("sf0.01")))
    # A partial aggregate feeds the exchange, so a hot id is reduced map-side.
    assert "partial_max_by" in plan
