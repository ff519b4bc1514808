"""Jobs over the recorded page responses of the notice search (``api_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderlake.sources import pages as pg
from tenderlake.sources.tables import read_table


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages")


def page_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per notice carried by each successful page response."""
    return pg.page_unnest(_pages(spark, data_dir))


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices of every complete paging run, each page from its first good attempt."""
    return pg.paged_scan(_pages(spark, data_dir))


def pending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages each paging run still owes, with the request needed to fetch them."""
    return pg.pending_pages(_pages(spark, data_dir))


def page_scan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of each paging run: declared against received pages and records."""
    return pg.page_scan_audit(_pages(spark, data_dir))
