"""Strict decoding of transaction JSON payloads.

A payload is accepted when it is one JSON object in standard double-quoted
syntax whose keys are only ``userId``, ``amount`` and ``timestamp`` (exact
case) and whose values are scalars. A repeated key keeps its last value.
``userId`` and ``timestamp`` are kept as text (a number keeps its JSON text);
``amount`` is a number or a string holding one in decimal notation (``"NaN"`` gives NaN).

Strict decoding runs as JVM column expressions: ``from_json`` with variant fields
keeps each value's JSON type, a corrupt-record column catches broken syntax,
and ``json_object_keys`` lists the keys actually present. Parsing the
payload wrapped as a JSON array rejects anything but exactly one value, so
trailing text and glued objects (``{...}{...}``) are malformed.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.functions.numbers import DECIMAL_TEXT

# Keys a transaction payload may hold.
TRANSACTION_KEYS = ("userId", "amount", "timestamp")

_PARSE_SCHEMA = "userId variant, amount variant, timestamp variant, _corrupt string"
_PARSE_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt",
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# Reasons a payload is set aside, in the order they are tested.
REASON_EMPTY = "empty"
REASON_MALFORMED = "malformed"
REASON_SCHEMA = "schema"
REASON_AMOUNT = "amount"


def _is_nested(kind: Column) -> Column:
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def _as_text(v: Column, kind: Column, payload: Column, key: str) -> Column:
    """A scalar's text: strings unquoted, numbers and booleans as written, null as null.

    Parsing rewrites numbers such as ``1.50``, so their text is taken from the
    payload, after the last mention of the key. Quotes inside strings are escaped,
    so only the key itself can match. A key written with escapes has no match and
    leaves the parsed number.
    """
    literal = F.regexp_extract(payload, rf'(?s).*"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return (
        F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
        .when(kind.isin("VOID", "BOOLEAN") | _is_nested(kind), F.when(kind == "BOOLEAN", v.cast("string")))
        .when(literal != "", literal)
        .otherwise(v.cast("string"))
    )


def _number_in_text(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT) | (text == "NaN"), text.try_cast("double"))


def decode_transactions(df: DataFrame, value: str = "value") -> DataFrame:
    """``df`` with the decoded columns ``user_id, amount, amount_present, timestamp, reason``.

    ``reason`` is null for an accepted payload, else the first that applies:
    ``empty`` (null or empty text), ``malformed`` (not one JSON object in
    double-quoted syntax), ``schema`` (another key or a nested value) or
    ``amount`` (missing, null or non-numeric amount). ``amount_present`` tells
    a missing or null amount apart from a non-numeric one.

    The work is staged in projections that each compute an expensive piece
    once (parse, key list, value kinds), so no piece is evaluated twice.
    Split the result with ``opsledger.operators.quarantine``.
    """
    base = list(df.columns)
    v = F.col(value)
    # Wrapped as an array, one object parses to exactly one element; glued or
    # trailing text makes the array invalid (null), a comma makes two.
    single = F.size(F.from_json(F.concat(F.lit("["), v, F.lit("]")), "array<string>", _PARSE_OPTIONS)) == 1
    parsed = df.select(
        *base,
        F.from_json(v, _PARSE_SCHEMA, _PARSE_OPTIONS).alias("_p"),
        F.json_object_keys(v).alias("_keys"),
        F.coalesce(single, F.lit(False)).alias("_single"),
    )
    kinds = parsed.select(
        *base,
        "_p",
        "_keys",
        "_single",
        F.schema_of_variant(F.col("_p.userId")).alias("_ku"),
        F.schema_of_variant(F.col("_p.amount")).alias("_ka"),
        F.schema_of_variant(F.col("_p.timestamp")).alias("_kt"),
    )
    ka = F.col("_ka")
    amount_v = F.col("_p.amount")
    amount = (
        F.when(ka == "STRING", _number_in_text(F.try_variant_get(amount_v, "$", "string")))
        .when(ka.isin("VOID", "BOOLEAN") | _is_nested(ka), F.lit(None).cast("double"))
        .otherwise(F.try_variant_get(amount_v, "$", "double"))
    )
    typed = kinds.select(
        *base,
        "_keys",
        "_ku",
        "_ka",
        "_kt",
        (F.col("_p").isNull() | F.col("_p._corrupt").isNotNull() | ~F.col("_single")).alias("_broken"),
        _as_text(F.col("_p.userId"), F.col("_ku"), v, "userId").alias("user_id"),
        amount.alias("amount"),
        (F.coalesce(ka, F.lit("VOID")) != "VOID").alias("amount_present"),
        _as_text(F.col("_p.timestamp"), F.col("_kt"), v, "timestamp").alias("timestamp"),
    )
    allowed = F.array(*[F.lit(k) for k in TRANSACTION_KEYS])
    keys = F.col("_keys")
    is_empty = v.isNull() | (v == "")
    malformed = keys.isNull() | F.col("_broken")
    other_key = ~F.forall(keys, lambda k: F.array_contains(allowed, k))
    nested = F.lit(False)
    for kind in ("_ku", "_ka", "_kt"):
        nested = nested | F.coalesce(_is_nested(F.col(kind)), F.lit(False))
    reason = (
        F.when(is_empty, F.lit(REASON_EMPTY))
        .when(malformed, F.lit(REASON_MALFORMED))
        .when(other_key | nested, F.lit(REASON_SCHEMA))
        .when(F.col("amount").isNull(), F.lit(REASON_AMOUNT))
    )
    return typed.select(*base, "user_id", "amount", "amount_present", "timestamp", reason.alias("reason"))


_LOOSE_KEYS = tuple(key.lower() for key in TRANSACTION_KEYS)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


class _NumberText(str):
    """A JSON number as written."""


def _loose_fields(payload: str | None) -> tuple[str | None, str | None, str | None]:
    """The texts of user, amount and timestamp in a JSON object, each null if it has none."""
    try:
        # Objects become tuples of pairs, arrays stay lists.
        pairs = json.loads(
            payload or "", object_pairs_hook=tuple, parse_int=_NumberText, parse_float=_NumberText, parse_constant=_reject_constant
        )
    except (ValueError, RecursionError):
        return None, None, None
    if not isinstance(pairs, tuple):
        return None, None, None
    fields = {key.lower(): value for key, value in pairs}
    user, amount, timestamp = (fields.get(key) for key in _LOOSE_KEYS)
    if isinstance(timestamp, _NumberText):
        timestamp = None
    # Halves of surrogate pairs have no UTF-8 form.
    return tuple(v.encode(errors="replace").decode() if isinstance(v, str) else None for v in (user, amount, timestamp))


def _read_loosely(payloads: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_loose_fields(p) for p in payloads], columns=["user_id", "amount", "timestamp"], dtype=object)


def decode_loosely(df: DataFrame, value: str = "value") -> DataFrame:
    """``df`` with ``user_id, amount, timestamp`` read from JSON objects that the strict rules reject.

    Keys match in any mix of upper and lower case, the last match in the text counts, and other keys
    may hold anything. ``amount`` is read as by ``decode_transactions``; null means that the record
    stays unreadable. ``user_id`` is a string or a number's JSON text and ``timestamp`` a string;
    other values give null.

    This runs in Python, for the few rejected records: ``from_json`` changes the text of numbers
    and gives up on objects that repeat a key somewhere within.
    """
    read_loosely = F.pandas_udf(_read_loosely, "user_id string, amount string, timestamp string")
    read = df.select("*", read_loosely(value).alias("_read"))
    return read.select(
        *df.columns, "_read.user_id", _number_in_text(F.col("_read.amount")).alias("amount"), "_read.timestamp"
    )
