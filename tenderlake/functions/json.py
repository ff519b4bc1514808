"""JSON helpers for schemaless notice documents.

Spark's ``from_json`` re-renders non-string values and its VARIANT parser rejects
the bare ``NaN`` token that notice feeds carry, so ordering and merging the
top-level fields of documents while keeping each value's exact JSON kind is done by
small Arrow-batched helpers. Everything around it (merging, grouping) stays in Spark.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NORMALISED = T.StructType([T.StructField("fields", T.StringType()), T.StructField("text", T.StringType())])
_render = json.JSONEncoder(ensure_ascii=False).encode


def _fields_of(text: str | None) -> dict:
    try:
        parsed = json.loads(text) if text is not None else {}
    except ValueError:
        return {}
    return parsed if isinstance(parsed, dict) else {}


def _in_name_order(fields: dict) -> str:
    return _render(dict(sorted(fields.items())))


@F.pandas_udf(_NORMALISED)
def _normalised(texts: pd.Series) -> pd.DataFrame:
    parsed = [_fields_of(text) for text in texts]
    return pd.DataFrame({"fields": [_render(sorted(p)) for p in parsed], "text": [_in_name_order(p) for p in parsed]}, dtype=object)


@F.pandas_udf(T.StringType())
def _overlaid(versions: pd.Series) -> pd.Series:
    def merged(texts):
        fields = {}
        for text in texts:
            fields |= json.loads(text)
        return _in_name_order(fields)

    return versions.map(merged, na_action="ignore")


def normalised_json_object(text: Column | str) -> Column:
    """A JSON object as ``text`` with its top-level fields in name order, and the names of these ``fields`` as one text.

    Values keep their JSON kind: strings stay quoted, explicit nulls are the text ``null`` and NaN stays ``NaN``.
    Text that is no JSON object counts as one without fields.
    """
    return _normalised(F.col(text) if isinstance(text, str) else text)


def overlaid_json_objects(versions: Column) -> Column:
    """One object from an array of normalised ones, oldest first: each field as in the last object that has it."""
    # Most arrays hold one object, which needs no parsing.
    return F.coalesce(_overlaid(F.when(F.size(versions) > 1, versions)), F.get(versions, F.lit(0)))


# An element put behind the parsed text. It is read only if the text is complete and nothing follows it.
_END_FIELD, _END = "_end_of_text", "1"


def _followed_by_end(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{_END_FIELD}":"{_END}"}}]'))


def json_object_or_null(text: Column | str, schema: T.StructType, corrupt_field: str = "_corrupt") -> Column:
    """Parse JSON text with a declared schema; null unless the text is exactly one JSON object.

    Spark's parser stops after the first value, so text behind it would pass. Here the object stands in an array, and
    a last element put behind it must be found in second place. ``schema`` must end with a
    string field named ``corrupt_field``, which Spark fills with malformed input.
    """
    c = F.col(text) if isinstance(text, str) else text
    options = {"columnNameOfCorruptRecord": corrupt_field, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    element = T.StructType([*schema.fields, T.StructField(_END_FIELD, T.StringType())])
    parsed = F.from_json(_followed_by_end(c), T.ArrayType(element), options)
    only, end = F.get(parsed, F.lit(0)), F.get(parsed, F.lit(1))
    complete = (F.size(parsed) == 2) & (end[_END_FIELD] == _END)
    return F.when(complete & only.isNotNull() & only[corrupt_field].isNull(), only)


def json_fields_or_null(text: Column | str) -> Column:
    """Map of a JSON object's top-level fields to their values as text; null unless the text is exactly one object."""
    c = F.col(text) if isinstance(text, str) else text
    parsed = F.from_json(_followed_by_end(c), T.ArrayType(T.MapType(T.StringType(), T.StringType())), {"allowSingleQuotes": "false"})
    complete = (F.size(parsed) == 2) & F.get(parsed, F.lit(1))[_END_FIELD].eqNullSafe(_END)
    return F.when(complete, F.get(parsed, F.lit(0)))
