"""GeoJSON structures: building features and collections, encoding and decoding.

A reading becomes a ``Feature`` holding a ``Point`` at ``[longitud, latitud]``
(longitude first) with properties ``nombre`` and ``aceleracion``. A window's
features are wrapped as ``{"type": "FeatureCollection", "features": [...]}``.

Two wire forms exist:

* ``typed``: every field present; unknown numbers written as ``0.0``;
* ``lenient``: a missing coordinate is JSON ``null`` inside ``coordinates``
  and a missing ``nombre`` or ``aceleracion`` is left out of ``properties``.

``F.to_json`` with ``ignoreNullFields`` gives the lenient form directly: null
struct fields are dropped and null array elements are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geosnap.functions.common import DECIMAL_TEXT, col_of, is_finite, json_number_type
from geosnap.functions.parsing import whole_object, wrapped_json

FEATURE_TYPE = "Feature"
POINT_TYPE = "Point"
COLLECTION_TYPE = "FeatureCollection"


def point_feature(longitud, latitud, nombre, aceleracion) -> Column:
    """A GeoJSON Point feature; nulls stay null inside the structure."""
    return F.struct(
        F.lit(FEATURE_TYPE).alias("type"),
        F.struct(
            F.array(col_of(longitud).cast("double"), col_of(latitud).cast("double")).alias("coordinates"),
            F.lit(POINT_TYPE).alias("type"),
        ).alias("geometry"),
        F.struct(
            col_of(nombre).cast("string").alias("nombre"),
            col_of(aceleracion).cast("double").alias("aceleracion"),
        ).alias("properties"),
    )


def typed_point_feature(longitud, latitud, nombre, aceleracion) -> Column:
    """A Point feature in the typed form: unknown numbers written as 0.0."""
    zero = F.lit(0.0)
    return point_feature(
        F.coalesce(col_of(longitud), zero),
        F.coalesce(col_of(latitud), zero),
        nombre,
        F.coalesce(col_of(aceleracion), zero),
    )


def feature_collection(features: Column | str) -> Column:
    """Wrap an array of features as a FeatureCollection structure."""
    return F.struct(F.lit(COLLECTION_TYPE).alias("type"), col_of(features).alias("features"))


def to_geojson(structure: Column | str) -> Column:
    """Compact JSON text of a feature or collection; null struct fields are left out."""
    return F.to_json(col_of(structure), {"ignoreNullFields": "true"})


def encodable(*numbers: Column | str) -> Column:
    """True when none of the numbers is NaN or infinite (JSON cannot hold those)."""
    ok = F.lit(True)
    for n in numbers:
        c = col_of(n)
        ok = ok & (c.isNull() | is_finite(c))
    return ok


# ---------------------------------------------------------------------------
# Decoding published snapshots


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def _number_or_null(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return v.isNull() | (kind == "VOID") | json_number_type(kind)


def _checked_feature(e: Column) -> Column:
    """One feature's fields and whether they have the accepted types.

    A path lookup through a non-object gives null, so finding two
    coordinates already proves that the feature and its geometry are objects.
    Each lookup happens once; the result is a struct of plain columns.
    """
    coords = F.try_variant_get(e, "$.geometry.coordinates", "array<variant>")
    lon, lat = coords.getItem(0), coords.getItem(1)
    props = F.try_variant_get(e, "$.properties", "variant")
    name = F.try_variant_get(props, "$.nombre", "variant")
    name_kind = F.schema_of_variant(name)
    acc = F.try_variant_get(props, "$.aceleracion", "variant")
    acc_kind = F.schema_of_variant(acc)
    acc_text = F.try_variant_get(acc, "$", "string")
    acc_text_num = acc_text.try_cast("double")
    acc_num = F.when(json_number_type(acc_kind), F.try_variant_get(acc, "$", "double")).when(
        (acc_kind == "STRING") & acc_text.rlike(DECIMAL_TEXT), acc_text_num
    )
    acc_ok = acc.isNull() | (acc_kind == "VOID") | json_number_type(acc_kind) | (
        (acc_kind == "STRING") & acc_text.rlike(DECIMAL_TEXT) & is_finite(acc_text_num)
    )
    ok = (
        (F.size(coords) == 2)
        & _number_or_null(lon)
        & _number_or_null(lat)
        & _is_object(props)
        & (name.isNull() | name_kind.isin("STRING", "VOID"))
        & acc_ok
    )
    return F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.try_variant_get(name, "$", "string").alias("nombre"),
        F.try_variant_get(lon, "$", "double").alias("longitud"),
        F.try_variant_get(lat, "$", "double").alias("latitud"),
        acc_num.alias("aceleracion"),
    )


def checked_features(text: Column | str, wrapped: Column | None = None) -> Column:
    """Every feature of a snapshot text with its ``ok`` flag, or null when ``features`` is no array.

    Returns ``array<struct<ok, nombre, longitud, latitud, aceleracion>>``.
    ``wrapped`` is the text's ``parsing.wrapped_json`` where a column has it.
    """
    text = col_of(text)
    parsed = whole_object(wrapped_json(text) if wrapped is None else wrapped, text)
    feats = F.try_variant_get(parsed, "$.features", "array<variant>")
    return F.transform(feats, _checked_feature)


def accepted_features(checked: Column | str) -> Column:
    """The checked features when all of them are ok, else null (the text is rejected)."""
    c = col_of(checked)
    return F.when(c.isNotNull() & ~F.array_contains(c.getField("ok"), False), c)


def snapshot_features(text: Column | str) -> Column:
    """Features of a published snapshot text, or null when it is not accepted.

    Accepted means: one strict JSON object whose ``features`` is an array of
    objects, each with ``geometry.coordinates`` an array of two numbers or
    nulls and ``properties`` an object; ``nombre`` a string or null and
    ``aceleracion`` a number, a numeric string or null. A missing property is
    null. Returns ``array<struct<ok, nombre, longitud, latitud, aceleracion>>``
    (``ok`` is true for every feature of an accepted text). On a DataFrame,
    prefer ``geosnap.operators.feed.with_features``, which computes the checked
    array once in its own projection.
    """
    return accepted_features(checked_features(text))
