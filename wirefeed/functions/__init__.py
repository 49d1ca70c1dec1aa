"""Column expressions used across the library."""

from wirefeed.functions.json_values import (
    clean_text_value,
    id_kind,
    is_json_null,
    member,
    normalize_authors,
    sanitize_id,
    variant_text,
)
from wirefeed.functions.text import (
    NOT_GIVEN,
    clean_text,
    default_unmatched,
    join_authors,
    lower_code,
    search_text,
    strip_unicode,
    tidy_lines,
    upper_title,
)
from wirefeed.functions.times import (
    cast_publish_time,
    parse_publish_time,
    seconds_between,
    valid_iso_time,
)

__all__ = [
    "NOT_GIVEN",
    "cast_publish_time",
    "clean_text",
    "clean_text_value",
    "default_unmatched",
    "id_kind",
    "join_authors",
    "is_json_null",
    "lower_code",
    "member",
    "normalize_authors",
    "parse_publish_time",
    "sanitize_id",
    "search_text",
    "seconds_between",
    "strip_unicode",
    "tidy_lines",
    "upper_title",
    "valid_iso_time",
    "variant_text",
]
