"""Rules for the dynamically typed members of raw API articles.

Raw article members arrive as ``VARIANT`` values (see
:mod:`wirefeed.sources.api_pages`).  The type of each value is tested with
``schema_of_variant`` before any conversion, because ``try_variant_get``
alone would happily turn ``"7"``, ``7.5`` or ``true`` into integers.

How Spark encodes JSON numbers in a variant decides the tests below: an
integer literal within 64 bits is ``BIGINT``; a literal with a fraction is a
``DECIMAL`` (``7.0`` becomes ``DECIMAL(1,0)``); an integer literal beyond 64
bits is a ``DECIMAL(p,0)`` outside the ``BIGINT`` range; exponents and very
long literals are ``DOUBLE``.

None of these keeps the spelling of the page, such as ``7.0`` or ``1e3``.  Where
a number may end up as text, :func:`spell_numbers` therefore turns such literals
into marked strings before the page is parsed; the cleaning rules below take
them for the numbers that they are and return them as they were written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wirefeed.functions.text import NOT_GIVEN, clean_text, strip_unicode

# In front of a number that is kept as text: a private character, which no news text needs.
_MARK = "\ue000"

# From the end of the last match on: strings, plain integers and anything that isn't a number; then a
# number with a fraction or an exponent, or of 39 digits and more, that isn't the key of an object.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_PLAIN = r"-?+(?:0|[1-9][0-9]{0,37}+)(?![0-9.eE+-])"
_SPELLED = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+(?![0-9.eE+-]|\s*+:)"
_NEXT_SPELLED = rf'(?s)\G((?:[^"0-9-]++|{_STRING}|{_PLAIN})*+)({_SPELLED})'

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1


def spell_numbers(body: Column) -> Column:
    """JSON text whose numbers keep their spelling through parsing; integers of up to 38 digits stay numbers."""
    return F.regexp_replace(body, _NEXT_SPELLED, f'$1"{_MARK}$2"')


def _as_written(text: Column) -> Column:
    """Text of a parsed value with the numbers of :func:`spell_numbers` as the page had them."""
    return F.regexp_replace(text, f'^{_MARK}|"{_MARK}([0-9.eE+-]+)"', "$1")


def variant_type(v: Column) -> Column:
    """``schema_of_variant`` of a value; NULL for a SQL NULL."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    """True for a JSON ``null`` or a missing member."""
    return v.isNull() | F.is_variant_null(v)


def variant_text(v: Column) -> Column:
    """A value as text: strings as they are, anything else as its JSON text."""
    return F.try_variant_get(v, "$", "string")


def member(v: Column, name: str) -> Column:
    """One member of a JSON object as a variant; NULL when absent or not an object."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def sanitize_id(v: Column) -> Column:
    """A JSON integer from 1 to 2^63-1 passes; anything else becomes -1.

    Strings (``"7"``), fractions (``7.0``), booleans, zero, negatives, NULL and
    integers beyond 64 bits all give -1.
    """
    as_long = F.try_variant_get(v, "$", "bigint")
    return (
        F.when((variant_type(v) == F.lit("BIGINT")) & (as_long > 0), as_long)
        .otherwise(F.lit(-1).cast("bigint"))
    )


def id_kind(v: Column) -> Column:
    """Classify a raw id value.

    Kinds: positive, non_positive, too_large, float, string, boolean, null,
    absent (``v`` is SQL NULL) and other (lists and objects).
    """
    t = variant_type(v)
    as_long = F.try_variant_get(v, "$", "bigint")
    as_decimal = F.try_variant_get(v, "$", "decimal(38,0)")
    integral_decimal = t.startswith("DECIMAL(") & t.endswith(",0)")
    beyond_long = (as_decimal > F.lit(_LONG_MAX).cast("decimal(38,0)")) | (
        as_decimal < F.lit(_LONG_MIN).cast("decimal(38,0)")
    )
    return (
        F.when(v.isNull(), F.lit("absent"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(t == F.lit("BIGINT"), F.when(as_long > 0, F.lit("positive")).otherwise(F.lit("non_positive")))
        .when(
            integral_decimal & beyond_long,
            F.when(as_decimal > 0, F.lit("too_large")).otherwise(F.lit("non_positive")),
        )
        .when(t.startswith("DECIMAL(") | t.isin("DOUBLE", "FLOAT"), F.lit("float"))
        .when(t == F.lit("STRING"), F.lit("string"))
        .when(t == F.lit("BOOLEAN"), F.lit("boolean"))
        .otherwise(F.lit("other"))
    )


def clean_text_value(v: Column, default: str = NOT_GIVEN) -> Column:
    """:func:`wirefeed.functions.text.clean_text` for a variant member.

    A non-string scalar is cleaned as its JSON text, so ``0`` gives ``"0"``.
    """
    return clean_text(F.when(~is_json_null(v), _as_written(variant_text(v))), default)


def _is_falsy(v: Column) -> Column:
    t = variant_type(v)
    return (
        is_json_null(v)
        | ((t == F.lit("STRING")) & variant_text(v).rlike(rf"\A(?:{_MARK}-?[0.]+(?:[eE].*)?)?\z"))
        | ((t == F.lit("BOOLEAN")) & ~F.try_variant_get(v, "$", "boolean"))
        | (
            (t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL("))
            & (F.try_variant_get(v, "$", "double") == F.lit(0.0))
        )
        | (t.startswith("OBJECT") & (F.size(F.json_object_keys(F.to_json(v))) == 0))
        | (t.startswith("ARRAY") & (F.size(F.try_variant_get(v, "$", "array<variant>")) == 0))
    )


def normalize_authors(v: Column) -> Column:
    """Authors of a raw article as ``ARRAY<STRING>``.

    * a list keeps order, repeats and empty strings; strings are stripped,
      other values become their JSON text and JSON nulls are dropped;
    * NULL, ``""``, ``0``, ``false``, ``[]`` and ``{}`` give ``[]``;
    * any other value (a non-empty string, a number, ``true``, an object)
      becomes a one-element list, never split on commas.
    """
    items = F.try_variant_get(v, "$", "array<variant>")
    one_item = F.transform(
        F.filter(items, lambda e: ~is_json_null(e)),
        lambda e: _as_written(
            F.when(variant_type(e) == F.lit("STRING"), strip_unicode(variant_text(e))).otherwise(F.to_json(e))
        ),
    )
    single = F.array(
        _as_written(F.when(variant_type(v) == F.lit("STRING"), strip_unicode(variant_text(v))).otherwise(F.to_json(v)))
    )
    return (
        F.when(_is_falsy(v), F.array().cast("array<string>"))
        .when(items.isNotNull(), one_item)
        .otherwise(single)
    )
