import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from tenderlake.cli import main
from tenderlake.plans.silver_table import read_silver_table
from tenderlake.session import new_run_folder


def test_run_day_seeds_then_merges(spark):
    root = new_run_folder(spark, "cli-day")
    day = spark.read.parquet(f"{sf_dir('sf0.01')}/api_pages.parquet").where(F.col("http_status") == 200).agg(
        F.max("data_inicial")
    ).first()[0]
    main(["run-day", "--data", sf_dir("sf0.01"), "--root", root, "--day", day])
    assert read_silver_table(spark, f"{root}/silver").count() >= spark.read.parquet(
        f"{sf_dir('sf0.01')}/silver_store.parquet"
    ).count()


def test_collect_fetches_from_the_live_search(spark, monkeypatch):
    import fake_search
    from tenderlake.sources import live_pages

    # The search is made up for the test and answers within the process.
    service = lambda url: lambda request, attempt: fake_search.fetch(url, {"pagina": request["pagina"], "dataInicial": request["data_inicial"]}, 1)
    monkeypatch.setattr(live_pages, "http_service", service)
    root = new_run_folder(spark, "cli-collect")
    arguments = ["collect", "--data", sf_dir("sf0.001"), "--root", root, "--url", "made-up", "--day", "20261015", "--delay", "0"]
    main(arguments)
    stored = read_silver_table(spark, f"{root}/silver")
    found = stored.where(F.col("razao_social") == "ÓRGÃO DE TESTE")
    assert found.count() == 120
