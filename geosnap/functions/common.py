"""Small helpers shared by the column-expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string holding one finite decimal number, e.g. "19.43", "-0.5", "1e3".
DECIMAL_TEXT = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"
# An integer as JSON writes it.
INTEGER_TEXT = "^-?[0-9]+\\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(x: Column) -> Column:
    """True for a number that is neither NaN nor infinite (null for null)."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def json_number_type(type_name: Column) -> Column:
    """True when a ``schema_of_variant`` type name is a JSON number."""
    return type_name.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | type_name.startswith(
        "DECIMAL("
    )

