"""Strict JSON tests and field access on string columns.

Spark's ``from_json`` is lenient: it turns the number ``12`` into the string
``"12"`` and wraps a lone object into an array.  The post rules need the real
JSON type of a value ("``id_str`` is a JSON string"), so parsing goes through
the VARIANT type: ``try_parse_json`` gives SQL NULL for text that is not JSON,
a typed variant otherwise, and ``schema_of_variant`` names the JSON type of a
scalar.  All of it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Follows the text inside the array that ``parse`` builds; no real text ends with it.
END_MARK = "end-of-text-7d1f"


def parse(text: Column) -> Column:
    """VARIANT of a JSON text; SQL NULL when the text is not valid JSON.

    The JSON text ``null`` parses to a variant null, which is not SQL NULL.
    Spark's parser stops after the first value, so the text is parsed as the
    first of two array elements: anything after it breaks the array or moves the
    second. The array of one lets the text be parsed once for both tests.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    return F.transform(
        F.array(pair),
        lambda v: F.when(
            F.try_variant_get(v, "$[1]", "string") == END_MARK, F.try_variant_get(v, "$[0]", "variant")
        ),
    )[0]


def as_object(value: Column, fields: list[str]) -> Column:
    """The listed top-level fields of a JSON object as a struct of variants.

    The struct is SQL NULL when ``value`` is not a JSON object, so
    ``as_object(...).isNotNull()`` is the object test.  Missing fields are
    NULL inside a non-null struct.
    """
    spec = ",".join(f"`{f}`:variant" for f in fields) or ""
    return F.try_variant_get(value, "$", f"struct<{spec}>")


def is_object(value: Column) -> Column:
    """True when a parsed variant is a JSON object (false for NULL input)."""
    return F.coalesce(F.try_variant_get(value, "$", "struct<>").isNotNull(), F.lit(False))


def is_string(value: Column) -> Column:
    """True when a variant holds a JSON string (false when absent)."""
    return F.coalesce(F.schema_of_variant(value) == F.lit("STRING"), F.lit(False))


def string_value(value: Column) -> Column:
    """The string held by a variant, or NULL unless it is a JSON string."""
    return F.when(is_string(value), value.cast("string"))


def field(value: Column, path: str) -> Column:
    """Variant at a JSON path such as ``$.place.full_name``; NULL if absent.

    A path through a non-object yields NULL instead of an error.
    """
    return F.try_variant_get(value, path, "variant")


def string_at(value: Column, path: str) -> Column:
    """String at a JSON path when it is a JSON string there, else NULL."""
    return string_value(field(value, path))
