"""Column functions over parsed JSON responses (``VARIANT`` values).

Responses drift: the same field arrives under different names, as a list or as
text, and flags arrive as numbers, strings or booleans. These helpers keep the
distinction the source relies on between an *absent* key (SQL NULL from
``try_variant_get``) and a key holding JSON ``null`` (a variant null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def field(v: Column, key: str) -> Column:
    """The value under ``key`` as a variant; NULL when the key is absent."""
    return F.try_variant_get(v, _path(key), "variant")


def at(v: Column, path: str) -> Column:
    """The value at a JSON path as a variant; NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """Type name of a variant: BIGINT, DECIMAL(..), DOUBLE, STRING, BOOLEAN, ARRAY<..>, OBJECT<..>, VOID."""
    return F.schema_of_variant(v)


def has_value(v: Column) -> Column:
    """True when the variant is present and not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def as_text(v: Column) -> Column:
    """A scalar's text (strings as themselves, numbers and booleans as written)."""
    return F.try_variant_get(v, "$", "string")


def as_array(v: Column) -> Column:
    """An array's elements as variants; NULL when not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def first_alias(v: Column, keys: list[str]) -> Column:
    """``struct(alias, value)`` of the first key present with a non-null value (even 0, false or '')."""
    options = [F.when(has_value(field(v, k)), F.struct(F.lit(k).alias("alias"), field(v, k).alias("value"))) for k in keys]
    return F.coalesce(*options) if len(options) > 1 else options[0]


def first_value(v: Column, keys: list[str]) -> Column:
    """The variant value of the first present non-null key among ``keys``."""
    options = [F.when(has_value(field(v, k)), field(v, k)) for k in keys]
    return F.coalesce(*options) if len(options) > 1 else options[0]


def truthy(v: Column) -> Column:
    """Loose truthiness of a JSON value; NULL for absent or JSON null.

    A string of ASCII digits is true unless its number is 0; any other string is
    true when non-empty (so 'false' is true); numbers are true unless 0;
    booleans are themselves; arrays and objects are true when non-empty.
    """
    t = kind(v)
    s = as_text(v)
    return (
        F.when(~has_value(v), F.lit(None).cast("boolean"))
        .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(t == "STRING", F.when(s.rlike(r"\A[0-9]+\z"), s.rlike("[1-9]")).otherwise(F.length(s) > 0))
        .when(t.startswith("ARRAY"), F.size(as_array(v)) > 0)
        .when(t.startswith("OBJECT"), t != "OBJECT<>")
        .otherwise(F.try_variant_get(v, "$", "double") != 0)
    )


def label_text(v: Column) -> Column:
    """Comma-joined text of a label list: strings as themselves, objects by their title.

    Objects without a title and other elements become compact JSON text. A
    scalar gives its text; NULL, JSON null or an absent value give ''.
    """

    def element(e: Column) -> Column:
        title = F.try_variant_get(e, "$.title", "string")
        return (
            F.when(kind(e) == "STRING", as_text(e))
            .when(kind(e).startswith("OBJECT") & title.isNotNull(), title)
            .otherwise(F.to_json(e))
        )

    t = kind(v)
    return (
        F.when(~has_value(v), F.lit(""))
        .when(t.startswith("ARRAY"), F.array_join(F.transform(as_array(v), element), ","))
        .when(t == "STRING", as_text(v))
        .when(t.startswith("OBJECT"), F.to_json(v))
        .otherwise(F.coalesce(as_text(v), F.to_json(v)))
    )


def compact_json(v: Column) -> Column:
    """Compact JSON text of a present value (``null`` for JSON null); NULL when absent."""
    return F.when(v.isNotNull(), F.to_json(v))
