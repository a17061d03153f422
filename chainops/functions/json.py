"""Typed access to JSON request bodies and event payloads.

Bodies are parsed once into a VARIANT (``try_parse_json``), which keeps the
JSON type of every value.  That tells apart what plain string extraction
cannot: an absent key, an explicit ``null``, the number ``5`` and the string
``"5"``.  Unparseable text gives a null variant instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse(text: Column | str) -> Column:
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


PARSED = "_json"


def with_parsed(df: DataFrame, text: str = "body") -> tuple[DataFrame, Column]:
    """Add the parsed form of JSON column ``text`` once, as its own column.

    Later expressions refer to that column, and Catalyst does not inline an
    expensive expression that is referenced many times, so each body is
    parsed once per row however many fields are read from it.
    """
    return df.withColumn(PARSED, parse(text)), F.col(PARSED)


def field(v, key: str) -> Column:
    """The value at ``$.key`` as a variant; SQL null when the key is absent."""
    return F.try_variant_get(raw(v), f"$.{key}", "variant")


class Typed:
    """A parsed JSON column together with per-key type-name columns computed once (see :func:`with_types`)."""

    def __init__(self, v: Column, types: dict[str, Column]):
        self.v = v
        self.types = types


def raw(v) -> Column:
    """The variant column behind ``v``."""
    return v.v if isinstance(v, Typed) else v


def type_col(key: str) -> str:
    return f"_jt_{key}"


def with_types(df: DataFrame, v: Column, keys: tuple[str, ...]) -> tuple[DataFrame, Typed]:
    """Add the JSON type name of each key as its own column, computed once per row.

    The returned :class:`Typed` handle makes every helper here read those
    columns instead of re-deriving a key's type in each expression.
    """
    out = df.select("*", *[F.schema_of_variant(field(v, k)).alias(type_col(k)) for k in keys])
    return out, Typed(v, {k: F.col(type_col(k)) for k in keys})


def _typed(v, key: str) -> bool:
    return isinstance(v, Typed) and key in v.types


def json_type(v, key: str) -> Column:
    """JSON type name of ``$.key``: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID (null),
    OBJECT<...>, ARRAY<...>; SQL null when absent."""
    if _typed(v, key):
        return v.types[key]
    return F.schema_of_variant(field(raw(v), key))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(raw(v)).startswith("OBJECT"), F.lit(False))


def present(v: Column, key: str) -> Column:
    """The key is present in the object (its value may be JSON null)."""
    return (json_type(v, key) if _typed(v, key) else field(v, key)).isNotNull()


def is_null_value(v: Column, key: str) -> Column:
    """The key is present with an explicit JSON null."""
    return F.coalesce(json_type(v, key) == "VOID" if _typed(v, key) else F.is_variant_null(field(v, key)), F.lit(False))


def is_number(v: Column, key: str) -> Column:
    t = json_type(v, key)
    return F.coalesce(t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def whole_number(v: Column, key: str) -> Column:
    """``$.key`` as BIGINT when it is a finite JSON number without a fraction, else null."""
    d = F.try_variant_get(raw(v), f"$.{key}", "double")
    ok = is_number(v, key) & ~F.isnan(d) & (d == F.floor(d)) & (F.abs(d) < F.lit(9.0e18))
    return F.when(ok, F.try_variant_get(raw(v), f"$.{key}", "decimal(38,0)").cast("bigint"))


def string_value(v: Column, key: str) -> Column:
    """``$.key`` when it is a JSON string, else null."""
    return F.when(json_type(v, key) == "STRING", F.try_variant_get(raw(v), f"$.{key}", "string"))


def bool_value(v: Column, key: str) -> Column:
    """``$.key`` when it is a JSON boolean, else null."""
    return F.when(json_type(v, key) == "BOOLEAN", F.try_variant_get(raw(v), f"$.{key}", "boolean"))


def falsy_flag(v: Column, key: str) -> Column:
    """``$.key`` reads as false: false, null or 0."""
    t = json_type(v, key)
    return (
        ((t == "BOOLEAN") & ~F.try_variant_get(raw(v), f"$.{key}", "boolean"))
        | (t == "VOID")
        | (is_number(v, key) & (F.try_variant_get(raw(v), f"$.{key}", "double") == 0))
    )
