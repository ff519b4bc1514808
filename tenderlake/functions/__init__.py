"""Column expressions: text rules, lenient numbers, dates, money and JSON helpers.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; only :func:`normalised_json_object` and :func:`overlaid_json_objects` run Python (Arrow batches).
"""

from tenderlake.functions.dates import (
    collection_window,
    publication_date,
    publication_day_key,
    utc_iso_text,
    utc_row_time_text,
    year_month,
)
from tenderlake.functions.json import json_object_or_null, normalised_json_object, overlaid_json_objects
from tenderlake.functions.numbers import (
    lenient_double,
    lenient_integer,
    money_decimal,
    money_round,
    nan_to_null,
    value_band,
)
from tenderlake.functions.text import classify_sector, keyword_match, is_blank

__all__ = [
    "classify_sector",
    "collection_window",
    "is_blank",
    "json_object_or_null",
    "keyword_match",
    "lenient_double",
    "lenient_integer",
    "money_decimal",
    "nan_to_null",
    "normalised_json_object",
    "overlaid_json_objects",
    "publication_date",
    "publication_day_key",
    "utc_iso_text",
    "utc_row_time_text",
    "value_band",
]
