"""Publication dates, the monthly key, collection windows and timestamp text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A publication text is readable when it starts (after optional spaces) with a
# yyyy-MM-dd calendar date that ends the text or is followed by 'T' or a space.
PUBLICATION_DATE_PREFIX = r"^ *([0-9]{4}-[0-9]{2}-[0-9]{2})(?: *\z|[T ])"

# Bounds a run request must respect.
YEAR_BOUNDS = (2020, 2100)
MONTH_BOUNDS = (1, 12)
DAY_BOUNDS = (1, 31)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def publication_date(text: Column | str) -> Column:
    """Calendar date at the start of the publication text, or null when unreadable.

    Impossible dates such as 2026-02-31 give null rather than an error.
    """
    prefix = F.regexp_extract(_col(text), PUBLICATION_DATE_PREFIX, 1)
    return F.when(prefix != "", F.try_to_date(prefix, "yyyy-MM-dd"))


def publication_day_key(text: Column | str) -> Column:
    """Publication day as yyyyMMdd text, null when the date is unreadable."""
    return F.date_format(publication_date(text), "yyyyMMdd")


def year_month(purchase_year: Column | str, publication_text: Column | str) -> tuple[Column, Column]:
    """(ano, mes) of the monthly series: the purchase year and the publication month."""
    ano = _col(purchase_year).try_cast("int")
    mes = F.month(publication_date(publication_text))
    return ano, mes


def collection_window(ano: Column | str, mes: Column | str, dia: Column | str, requested_at: Column | str) -> Column:
    """Struct(data_inicial, data_final, status) of the one-day window a run request means.

    A given value outside its bounds, or a full date that is not on the calendar,
    rejects the request. A full valid date is used as given; otherwise the window
    is the UTC date of the request time.
    """
    a, m, d = _col(ano), _col(mes), _col(dia)

    def out_of(c: Column, bounds: tuple[int, int]) -> Column:
        return c.isNotNull() & ((c < bounds[0]) | (c > bounds[1]))

    all_given = a.isNotNull() & m.isNotNull() & d.isNotNull()
    given_date = F.when(
        all_given,
        F.try_to_date(F.format_string("%04d-%02d-%02d", a.cast("int"), m.cast("int"), d.cast("int")), "yyyy-MM-dd"),
    )
    rejected = (
        out_of(a, YEAR_BOUNDS) | out_of(m, MONTH_BOUNDS) | out_of(d, DAY_BOUNDS) | (all_given & given_date.isNull())
    )
    today = F.to_date(utc_wall_clock(_col(requested_at)))
    day = F.when(rejected, F.lit(None).cast("date")).when(all_given, given_date).otherwise(today)
    text = F.date_format(day, "yyyyMMdd")
    status = F.when(rejected, F.lit("rejected")).when(all_given, F.lit("given")).otherwise(F.lit("today"))
    return F.struct(text.alias("data_inicial"), text.alias("data_final"), status.alias("status"))


def utc_wall_clock(ts: Column) -> Column:
    """The timestamp shifted so that rendering in the session zone shows UTC wall time."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_row_time_text(ts: Column | str) -> Column:
    """Row time as UTC 'yyyy-MM-dd HH:mm:ss[.ffffff]' with no zone (fraction only when non-zero)."""
    c = _col(ts)
    wall = utc_wall_clock(c)
    return F.when(c.isNotNull(), F.concat(F.date_format(wall, "yyyy-MM-dd HH:mm:ss"), _fraction_of(c, wall)))


def utc_iso_text(ts: Column | str) -> Column:
    """Update time as ISO-8601 'yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00'."""
    c = _col(ts)
    wall = utc_wall_clock(c)
    return F.when(
        c.isNotNull(),
        F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss"), _fraction_of(c, wall), F.lit("+00:00")),
    )


def _fraction_of(original: Column, wall: Column) -> Column:
    return F.when(
        F.unix_micros(original) % 1_000_000 != 0, F.concat(F.lit("."), F.date_format(wall, "SSSSSS"))
    ).otherwise(F.lit(""))
