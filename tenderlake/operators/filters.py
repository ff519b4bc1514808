"""Request filters of the notice search: publication window, method and state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.dates import publication_date
from tenderlake.schemas import DEFAULT_DAY, DEFAULT_MODALITY


def _day(text: str) -> dt.date:
    return dt.datetime.strptime(text, "%Y%m%d").date()


def window_filter(raw: DataFrame, start: str = DEFAULT_DAY, end: str = DEFAULT_DAY) -> DataFrame:
    """Notices whose publication date (date part of the text) lies in [start, end]."""
    d = publication_date("dataPublicacaoPncp")
    return raw.where(d.between(F.lit(_day(start)), F.lit(_day(end))))


def modality_filter(raw: DataFrame, modality: int = DEFAULT_MODALITY) -> DataFrame:
    """Notices of one procurement method id; null ids are dropped."""
    return raw.where(F.col("modalidadeId") == F.lit(modality))


def state_filter(raw: DataFrame, state: str | None = "sp") -> DataFrame:
    """Notices of one state (argument upper-cased, stored value compared as is); empty keeps all."""
    if state is None or state == "":
        return raw
    return raw.where(F.col("unidadeOrgao.ufSigla") == F.lit(state.upper()))
