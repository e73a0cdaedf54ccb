"""Parsing heartbeat messages into readings, for both wire profiles.

A heartbeat is one JSON object such as
``{"nombre": "ana", "latitud": 4.5, "longitud": -74.0, "aceleracion": 3.0}``.
The text is parsed once, in the JVM, into a Spark ``VARIANT``; the type of each
field is then read with ``schema_of_variant`` so that a JSON number, a numeric
string, a boolean and an object are told apart (a string-typed ``from_json``
cannot do that).

Rules shared by both profiles:

* the text must be exactly one strict JSON object (double quotes, no ``NaN``
  or ``Infinity``, white space around it allowed); keys are case-sensitive,
  unknown keys are ignored and a repeated key takes its last value;
* ``nombre`` is a JSON string (kept exactly) or an integer (its digits);
* ``latitud``, ``longitud`` and ``aceleracion`` are JSON numbers, or strings
  whose whole text is a finite decimal number; any other type, and any
  non-finite value, rejects the message. Out-of-range values are kept.

Profile differences:

* ``typed``: a missing or null ``nombre`` rejects; a missing or null number
  becomes ``0.0``.
* ``lenient``: a missing or null field stays null; nameless readings are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosnap.functions.common import DECIMAL_TEXT, INTEGER_TEXT, is_finite, json_number_type

# JSON white space: space, tab, line feed and carriage return.
JSON_WHITESPACE = " \t\n\r"

TYPED = "typed"
LENIENT = "lenient"
PROFILES = (TYPED, LENIENT)

NAME_FIELD = "nombre"
NUMBER_FIELDS = ("latitud", "longitud", "aceleracion")
READING_FIELDS = (NAME_FIELD,) + NUMBER_FIELDS

# Reject reasons, in the order they are checked.
MALFORMED = "malformed_json"
BAD_NAME = "bad_nombre"
MISSING_NAME = "missing_nombre"
BAD_NUMBER = "bad_number"
NON_FINITE = "non_finite_number"


def check_profile(profile: str) -> str:
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    return profile


def wrapped_json(text: Column) -> Column:
    """The text parsed inside an array, before a hash of itself; see :func:`whole_json`."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def whole_json(wrapped: Column, text: Column) -> Column:
    """The text as a variant when it is exactly one strict JSON value, else null.

    Spark's parser stops after the first complete value. Text behind it would
    stand between the value and the hash, or hide the hash, so a value that is
    followed directly by the hash is all there is. ``wrapped`` is
    :func:`wrapped_json` of the text, best computed in a projection of its own.

    Needs ``spark.sql.variant.allowDuplicateKeys=true`` (see ``geosnap.session``)
    so that a repeated key keeps its last value instead of failing the parse.
    """
    alone = (F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(alone, F.try_variant_get(wrapped, "$[0]", "variant"))


def whole_object(wrapped: Column, text: Column) -> Column:
    """As :func:`whole_json`, for a text that is one JSON object."""
    return F.when(F.btrim(text, F.lit(JSON_WHITESPACE)).startswith("{"), whole_json(wrapped, text))


def strict_json(text: Column) -> Column:
    """True when the text is exactly one strict JSON value (white space around it allowed)."""
    return whole_json(wrapped_json(text), text).isNotNull()


def json_field(obj: Column, key: str) -> Column:
    """One field of a parsed object as a variant; SQL null when the key is missing."""
    return F.try_variant_get(obj, f"$.{key}", "variant")


def number_value(field: Column, kind: Column) -> Column:
    """The field as a double: a JSON number or a numeric string, else null.

    ``kind`` is the field's ``schema_of_variant``.
    """
    text = F.try_variant_get(field, "$", "string")
    return F.when(json_number_type(kind), F.try_variant_get(field, "$", "double")).when(
        (kind == "STRING") & text.rlike(DECIMAL_TEXT), text.try_cast("double")
    )


def name_value(text: Column, field: Column, kind: Column) -> Column:
    """The field as a name: a JSON string as is, an integer as its digits, else null.

    A number's digits are taken from the message ``text``, so an integer of any
    length is kept whole and ``7.0`` is no integer.
    """
    digits = F.from_json(text, f"{NAME_FIELD} string").getField(NAME_FIELD)
    return F.when(kind == "STRING", F.try_variant_get(field, "$", "string")).when(
        json_number_type(kind) & digits.rlike(INTEGER_TEXT), digits
    )


def _c(stage: str, key: str) -> Column:
    return F.col(f"_p{stage}_{key}")


def with_parsed_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the staged parse columns of ``value`` (all named ``_p*``).

    Each stage is its own projection so that every variant function runs
    once per row: the parse, the field lookups, their JSON types, then the
    typed values and flags. The reject reason and the reading fields are then
    plain expressions over these columns (:func:`reject_reason`,
    :func:`reading_value`); :func:`drop_parsed_fields` removes them.
    """
    staged = df.withColumn("_pwrapped", wrapped_json(F.col(value)))
    staged = staged.withColumn("_pjson", whole_object(F.col("_pwrapped"), F.col(value)))
    staged = staged.withColumns({f"_pf_{k}": json_field(F.col("_pjson"), k) for k in READING_FIELDS})
    staged = staged.withColumns({f"_pt_{k}": F.schema_of_variant(_c("f", k)) for k in READING_FIELDS})
    values = {"_pv_nombre": name_value(F.col(value), _c("f", NAME_FIELD), _c("t", NAME_FIELD))}
    for k in NUMBER_FIELDS:
        values[f"_pv_{k}"] = number_value(_c("f", k), _c("t", k))
    for k in READING_FIELDS:
        values[f"_pa_{k}"] = _c("f", k).isNull() | (_c("t", k) == "VOID")
    return staged.withColumns(values)


def drop_parsed_fields(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_p")])


def reject_reason(profile: str) -> Column:
    """Why the profile rejects the message (null when accepted), over :func:`with_parsed_fields`."""
    check_profile(profile)
    bad_number = F.lit(False)
    non_finite = F.lit(False)
    for k in NUMBER_FIELDS:
        present = ~_c("a", k)
        bad_number = bad_number | (present & _c("v", k).isNull())
        non_finite = non_finite | (present & _c("v", k).isNotNull() & ~is_finite(_c("v", k)))
    reason = F.when(F.col("_pjson").isNull(), F.lit(MALFORMED))
    reason = reason.when(~_c("a", NAME_FIELD) & _c("v", NAME_FIELD).isNull(), F.lit(BAD_NAME))
    if profile == TYPED:
        reason = reason.when(_c("a", NAME_FIELD), F.lit(MISSING_NAME))
    return reason.when(bad_number, F.lit(BAD_NUMBER)).when(non_finite, F.lit(NON_FINITE))


def reading_value(key: str, profile: str) -> Column:
    """A reading field of the profile, over :func:`with_parsed_fields`."""
    check_profile(profile)
    if key in NUMBER_FIELDS and profile == TYPED:
        return F.coalesce(_c("v", key), F.lit(0.0))
    return _c("v", key)
