"""Fields of event bodies that the transaction schema does not know."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.schemas import INDEX_COLUMNS, TRANSACTION_COLUMNS
from txnlake.sources.events import body_text, once, only_object


def _field_texts(body: bytes) -> dict[str, str | None] | None:
    """The top-level fields of a JSON object, each with the text that stands for its value."""
    decoder, between = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=str), re.compile(r"[\s,:]*")
    text, fields = body.decode(errors="replace"), {}
    try:
        at = between.match(text, text.index("{") + 1).end()
        while text[at] != "}":
            name, at = decoder.raw_decode(text, at)
            start = between.match(text, at).end()
            value, at = decoder.raw_decode(text, start)
            if text[start] != '"':
                value = None if text[start:at] in ("null", "NaN") else text[start:at]
            fields[name.encode(errors="replace").decode()] = value and value.encode(errors="replace").decode()
            at = between.match(text, at).end()
    except (ValueError, IndexError, RecursionError):
        return None
    return fields


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def _exact_values(bodies: pd.Series) -> pd.Series:
    return bodies.map(_field_texts)


def unknown_fields(envelopes: DataFrame, keep: list[str]) -> DataFrame:
    """The top-level fields of each body that are no transaction fields: ``keep``, ``field`` and ``value``.

    Text has its escapes resolved; null and a bare NaN give NULL; anything else is its JSON text as it stands, so 1.50 stays
    1.50. A field that a body repeats gives one row. ``from_json`` would rewrite numbers and spaces, so the bodies that hold
    an unknown field, and only those, are read again in Python. A value that Python cannot read is taken from ``from_json``.
    """
    known = F.array(*[F.lit(name) for name in [*TRANSACTION_COLUMNS, *INDEX_COLUMNS]])

    def new_values(fields: Column) -> Column:
        names = F.array_except(F.map_keys(fields), known)
        return F.transform(names, lambda name: F.struct(name.alias("field"), fields[name].alias("value")))

    found = (envelopes.select(*keep, "body", once(only_object(body_text("body"), "array<map<string,string>>"), new_values).alias("_new"))
                      .where(F.size("_new") > 0).withColumn("_exact", _exact_values("body")))
    return (found.select(*keep, "_exact", F.inline("_new"))
                 .withColumn("value", F.when(F.col("_exact").isNull(), F.col("value")).otherwise(F.col("_exact")[F.col("field")]))
                 .drop("_exact"))
