"""Event envelopes: decoding, JSON parsing, quarantine rules and encoding.

An envelope carries a binary UTF-8 JSON ``body`` (one transaction) and the
broker's ``enqueuedTime``. Parsing is permissive, as a broker feed needs:

* unknown keys are ignored and missing keys give NULL;
* a value its field's type cannot hold (``12345.0`` or ``"7"`` for an integer,
  text for a number) gives NULL while the other fields survive;
* a bare ``NaN`` gives NaN in a double field and NULL in a text field;
* a body that is not one JSON object gives a row of NULLs.

All of it is ``from_json`` on the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.schemas import (
    DOUBLE_FIELDS,
    INTEGER_FIELDS,
    STREAM_BRONZE_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSACTION_FIELDS,
    TRANSACTION_SCHEMA,
)

# The JSON writer spells a bare NaN token in a text field like this.
_BARE_NAN_AS_TEXT = '"NaN"'

# How a number that is no integer, or text, shows in an integer field. 12345.0 is a short decimal without a
# scale; whole numbers beyond 64 bits are longer ones.
_NOT_INTEGER = r"^(STRING|FLOAT|DOUBLE|DECIMAL\((\d+,[1-9]\d*|(\d|1[0-8]),0)\))$"

QUARANTINE_REASONS = ["not_json", "no_id", "bad_type"]


def body_text(body="body") -> Column:
    """The envelope body decoded as UTF-8 text."""
    return (F.col(body) if isinstance(body, str) else body).cast("string")


def decode_envelope(envelopes: DataFrame) -> DataFrame:
    """Keep the body as ``json_str`` and the arrival time as ``event_enqueued_ts``."""
    return envelopes.select(body_text("body").alias("json_str"),
                            F.col("enqueuedTime").alias("event_enqueued_ts"))


def parse_event_json(text, schema: T.StructType = TRANSACTION_SCHEMA) -> Column:
    """Permissive parse of a JSON body into a struct of ``schema``.

    A body that is not exactly one JSON object gives a struct of NULLs.
    """
    nothing = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return F.coalesce(only_object(F.col(text) if isinstance(text, str) else text,
                                   T.ArrayType(schema)), nothing)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` needs it."""
    return F.transform(F.array(value), use)[0]


def only_object(text: Column, objects) -> Column:
    """The single object that ``text`` holds, or NULL.

    The parser stops at the end of the first object. Inside an array it reads on, so text or
    further objects after the first show.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), objects,
                         {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"})
    return once(parsed, lambda found: F.when(F.size(found) == 1, found[0]))


def _field(struct: str, name: str, dtype: T.DataType) -> Column:
    c = F.col(f"{struct}.`{name}`")
    if isinstance(dtype, T.StringType):
        c = F.when(c != F.lit(_BARE_NAN_AS_TEXT), c)
    return c.alias(name)


def flatten_payload(parsed: DataFrame, struct: str = "data",
                    keep: list[str] | None = None) -> DataFrame:
    """Expand the parsed struct to the 22 transaction columns, then ``keep``."""
    cols = [_field(struct, n, t) for n, t in TRANSACTION_FIELDS]
    return parsed.select(*cols, *(keep or []))


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Streaming-bronze rows from envelopes: 22 fields plus ``event_enqueued_ts``.

    Works on batch and streaming DataFrames alike; one row per envelope.
    """
    decoded = decode_envelope(envelopes).withColumn("data", parse_event_json("json_str"))
    return flatten_payload(decoded, keep=["event_enqueued_ts"]).select(*STREAM_BRONZE_COLUMNS)


def parsed_with_envelope(envelopes: DataFrame, keep: list[str]) -> DataFrame:
    """Parsed transaction fields next to envelope columns ``keep``."""
    parsed = envelopes.withColumn("data", parse_event_json(body_text("body")))
    return flatten_payload(parsed, keep=keep)


def quarantine_reason(body="body") -> Column:
    """Why a body cannot load cleanly, or NULL when it can.

    ``not_json``: not one JSON object (bare NaN tokens are allowed).
    ``no_id``: ``trans_num`` missing, null or not text.
    ``bad_type``: an integer field holds a non-integer number or text, or a
    double field holds text.
    """
    checked = ", ".join(f"{name}: variant" for name in ["trans_num", *INTEGER_FIELDS, *DOUBLE_FIELDS])

    def reason(fields: Column) -> Column:
        kind = lambda name: F.coalesce(F.schema_of_variant(fields[name]), F.lit(""))
        bad = [kind(name).rlike(_NOT_INTEGER) for name in INTEGER_FIELDS] + [kind(name) == "STRING" for name in DOUBLE_FIELDS]
        return (F.when(fields.isNull(), F.lit("not_json"))
                 .when(kind("trans_num") != "STRING", F.lit("no_id"))
                 .when(reduce(or_, bad), F.lit("bad_type")))

    return once(only_object(body_text(body), f"array<struct<{checked}>>"), reason)


def repaired_events(envelopes: DataFrame, keep: list[str]) -> DataFrame:
    """Envelopes that parsing alone would spoil because a whole number was written as a decimal (``12345.0``).

    Returns ``keep`` and the 22 transaction fields, with each such number as the integer that it is,
    to the last digit. Real fractions, text and numbers too large for an integer field give NULL, as always.
    """
    loose = T.StructType([T.StructField(n, T.VariantType() if n in INTEGER_FIELDS else t) for n, t in TRANSACTION_FIELDS])
    digits = T.StructType([T.StructField(n, T.DecimalType(38, 19)) for n in INTEGER_FIELDS])

    def fields(data: Column) -> Column:
        # Numbers with an exponent are doubles by now; their digits are read once more, exactly.
        exact = only_object(body_text("body"), T.ArrayType(digits))
        columns, repaired = [], []
        for name, dtype in TRANSACTION_FIELDS:
            value = data[name]
            if name in INTEGER_FIELDS:
                kind, number = F.coalesce(F.schema_of_variant(value), F.lit("")), exact[name]
                text = (F.when(kind.rlike("^(DOUBLE|FLOAT)$"), F.when(number % 1 == 0, number.cast("decimal(38,0)").cast("string")))
                         .when(kind.rlike("^(BIGINT|DECIMAL.*)$"), F.try_variant_get(value, "$", "string")))
                value = F.when(text.rlike("^-?[0-9]+$"), text.try_cast(dtype))
                repaired.append((kind != "BIGINT") & value.isNotNull())
            elif isinstance(dtype, T.StringType):
                value = F.when(value != F.lit(_BARE_NAN_AS_TEXT), value)
            columns.append(value.alias(name))
        return F.struct(*columns, reduce(or_, repaired).alias("repaired"))

    parsed = only_object(body_text("body"), T.ArrayType(loose))
    rows = F.filter(F.transform(F.array(parsed), fields), lambda row: row.repaired)
    return envelopes.select(*keep, F.inline(rows)).drop("repaired")


def encode_event_json(columns: list[str] | None = None) -> Column:
    """One JSON object per row holding ``columns`` (all by default).

    NULL fields are written as ``null``; NaN doubles are written as bare ``NaN``
    and parse back as NaN.
    """
    cols = columns if columns is not None else ["*"]
    body = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    for name in DOUBLE_FIELDS:  # quotes inside text values are escaped, so only the field itself matches
        body = F.replace(body, F.lit(f'"{name}":"NaN"'), F.lit(f'"{name}":NaN'))
    return body


__all__ = [
    "QUARANTINE_REASONS", "TRANSACTION_COLUMNS", "body_text", "decode_envelope",
    "encode_event_json", "flatten_payload", "parse_envelopes", "parse_event_json",
    "parsed_with_envelope", "quarantine_reason", "repaired_events",
]
