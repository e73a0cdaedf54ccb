"""Turning the raw message log into readings, and quarantining what cannot be parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosnap.functions import parsing
from geosnap.session import configure

READING_COLUMNS = ["nombre", "latitud", "longitud", "aceleracion"]


def parse_messages(messages: DataFrame, profile: str = parsing.TYPED, value: str = "value") -> DataFrame:
    """Add ``reject_reason`` and the reading fields parsed from ``value``.

    Every input row is kept; ``reject_reason`` is null for accepted rows. The
    text is parsed once into a variant, then each field is looked up once.
    """
    parsing.check_profile(profile)
    configure(messages.sparkSession)
    staged = parsing.with_parsed_fields(messages, value)
    cols = {"reject_reason": parsing.reject_reason(profile)}
    cols.update({k: parsing.reading_value(k, profile) for k in parsing.READING_FIELDS})
    return parsing.drop_parsed_fields(staged.withColumns(cols))


def _keep_when(parsed: DataFrame, keep: F.Column, carried: list[str], produced: list[str]) -> DataFrame:
    """Rows where ``keep`` holds, as a zero-or-one-row flat map over ``parsed``.

    A plain ``where`` on a parsed column would be pushed below the parse by
    the optimizer, which then inlines the whole parse into the filter and
    evaluates it again for every reference. Expanding a 0/1-element array
    with ``inline`` keeps the parse in one projection, evaluated once per row.
    """
    item = F.struct(*[F.col(c) for c in produced])
    return parsed.select(*carried, F.inline(F.when(keep, F.array(item))))


def accepted_readings(messages: DataFrame, profile: str = parsing.TYPED, value: str = "value") -> DataFrame:
    """Rows the profile accepts, with the raw text replaced by the parsed fields."""
    parsed = parse_messages(messages, profile, value)
    carried = [c for c in messages.columns if c != value]
    return _keep_when(parsed, F.col("reject_reason").isNull(), carried, READING_COLUMNS)


def rejected_messages(messages: DataFrame, profile: str = parsing.TYPED, value: str = "value") -> DataFrame:
    """Rows the profile rejects, with their text and the reason, tagged with the profile."""
    parsed = parse_messages(messages, profile, value)
    rejected = _keep_when(parsed, F.col("reject_reason").isNotNull(), messages.columns, ["reject_reason"])
    return rejected.select(F.lit(profile).alias("profile"), *messages.columns, "reject_reason")


def rejects_both_profiles(messages: DataFrame) -> DataFrame:
    """Every (profile, stored row) that the profile rejects, in one pass over the log.

    The text is parsed once; both profiles' rules are applied to the same
    variant in one projection, then each row expands to one row per profile
    and only the rejecting ones are kept (a filter on the expanded rows, so it
    cannot be pushed below the parse).
    """
    configure(messages.sparkSession)
    staged = parsing.with_parsed_fields(messages)
    reasons = staged.select(
        *messages.columns, *[parsing.reject_reason(p).alias(f"_reason_{p}") for p in parsing.PROFILES]
    )
    per_profile = F.array(
        *[F.struct(F.lit(p).alias("profile"), F.col(f"_reason_{p}").alias("reject_reason")) for p in parsing.PROFILES]
    )
    expanded = reasons.select(*messages.columns, F.inline(per_profile))
    return expanded.where(F.col("reject_reason").isNotNull()).select("profile", *messages.columns, "reject_reason")
