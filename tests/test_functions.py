"""Edge cases of the cleaning rules for raw API articles.

Values are JSON fragments invented for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wirefeed.functions import (
    cast_publish_time,
    clean_text,
    clean_text_value,
    id_kind,
    normalize_authors,
    parse_publish_time,
    sanitize_id,
    search_text,
)


def _one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first()["r"]


def _json(spark, expr, fragment):
    df = spark.createDataFrame([(fragment,)], "j string").select(F.parse_json("j").alias("v"))
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value,expected",
    [
        (None, "Not Given"),
        ("", "Not Given"),
        (" \n ", ""),
        (" a \r\n\n b  c\t", "a\nb  c"),
        ("a\rb", "a\rb"),
        (" x \n　y ", "x\ny"),
        ("&amp; stays", "&amp; stays"),
    ],
)
def test_clean_text(spark, value, expected):
    assert _one(spark, clean_text, value) == expected


@pytest.mark.parametrize(
    "fragment,expected",
    [("5", "5"), ("0", "0"), ('"  x "', "x"), ("null", "Not Given"), ('""', "Not Given"), ("true", "true")],
)
def test_clean_text_value(spark, fragment, expected):
    assert _json(spark, clean_text_value, fragment) == expected


@pytest.mark.parametrize(
    "fragment,expected",
    [
        ("7", 7),
        ("9223372036854775807", 9223372036854775807),
        ("0", -1),
        ("-3", -1),
        ('"7"', -1),
        ("7.0", -1),
        ("null", -1),
        ("false", -1),
        ("true", -1),
        ("99999999999999999999", -1),
        ("[7]", -1),
    ],
)
def test_sanitize_id(spark, fragment, expected):
    assert _json(spark, sanitize_id, fragment) == expected


@pytest.mark.parametrize(
    "fragment,expected",
    [
        ("7", "positive"),
        ("0", "non_positive"),
        ("-3", "non_positive"),
        ("99999999999999999999", "too_large"),
        ("7.0", "float"),
        ("1e2", "float"),
        ('"7"', "string"),
        ("true", "boolean"),
        ("null", "null"),
        ("[1]", "other"),
        ('{"a": 1}', "other"),
    ],
)
def test_id_kind(spark, fragment, expected):
    assert _json(spark, id_kind, fragment) == expected


def test_id_kind_absent(spark):
    df = spark.createDataFrame([('{"title": "x"}',)], "j string").select(F.parse_json("j").alias("v"))
    kind = df.select(id_kind(F.try_variant_get("v", "$.id", "variant")).alias("k")).first()["k"]
    assert kind == "absent"


@pytest.mark.parametrize(
    "fragment,expected",
    [
        ('[" A ", "", "A"]', ["A", "", "A"]),
        ('" A, B "', ["A, B"]),
        ('" "', [""]),
        ("12", ["12"]),
        ("null", []),
        ('""', []),
        ("[]", []),
        ("{}", []),
        ("0", []),
        ("false", []),
        ("true", ["true"]),
        ('{"a":1}', ['{"a":1}']),
        ('["A", null, 1]', ["A", "1"]),
    ],
)
def test_normalize_authors(spark, fragment, expected):
    assert _json(spark, normalize_authors, fragment) == expected


@pytest.mark.parametrize(
    "value,expected",
    [
        ("2024-03-05 10:07:42", "2024-03-05T10:07:42"),
        ("2024-3-5 1:2:3", "2024-03-05T01:02:03"),
        ("", None),
        ("2024-03-05", None),
        ("2024-02-30 00:00:00", None),
        ("2024-03-05T10:07:42", None),
        ("2024-03-05 24:00:00", None),
        ("yesterday", None),
        (None, None),
    ],
)
def test_parse_publish_time(spark, value, expected):
    assert _one(spark, parse_publish_time, value) == expected


def test_parse_publish_time_swapped(spark):
    swapped = _one(spark, lambda c: parse_publish_time(c, swap_minute_second=True), "2024-03-05 10:07:42")
    assert swapped == "2024-03-05T10:42:07"


def test_cast_publish_time_is_strict(spark):
    assert _one(spark, cast_publish_time, "2025-02-30T00:00:00") is None
    assert _one(spark, cast_publish_time, "2025-02-03") is None
    assert str(_one(spark, cast_publish_time, "2025-02-03T04:05:06")) == "2025-02-03 04:05:06"


def test_cast_publish_time_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 does not exist on this day in New York; a zone-free time keeps it.
        got = _one(spark, cast_publish_time, "2025-03-09T02:30:00")
        assert str(got) == "2025-03-09 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("q", ["ab", "x" * 101, None])
def test_search_text_rejects(q):
    with pytest.raises(ValueError):
        search_text(q)
