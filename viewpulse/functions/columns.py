"""Column expressions shared by the jobs.

Everything here returns a Spark ``Column`` built from built-in functions, so it
stays inside whole-stage code generation and needs no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five engagement counters, in the order every report and check uses.
COUNTERS = ["viewCount", "likeCount", "dislikeCount", "favoriteCount", "commentCount"]

# An integer written in decimal with an optional sign and nothing else.
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
# A JSON counter: decimal digits only, no sign, spaces or fraction.
_UNSIGNED_DIGITS = r"\A[0-9]+\z"

# RFC 3339 with optional fractional seconds and a `Z` or `+hh:mm` offset.
RFC3339_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# The plain form the model export uses; its values are UTC wall-clock times.
PLAIN_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_computed_once(df, named: dict[str, Column]):
    """Add columns that later filters must not recompute.

    A filter on a computed column is normally pushed below the projection by
    substituting the expression, so an expensive one (JSON parsing) would run in
    both places. Producing the columns with ``inline`` of a one-element array - a
    generator, which filters are not pushed through - evaluates them once per row.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in named.items()]))
    return df.select("*", F.inline(packed))


def int64_text(c: str | Column, trim: bool = False) -> Column:
    """The 64-bit integer a decimal text holds, or null.

    Accepts an optional sign and digits (after trimming surrounding white space
    when ``trim``); rejects fractions such as ``12.0``, words, empty text and
    values outside the signed 64-bit range.
    """
    text = col_of(c)
    if trim:
        text = F.regexp_replace(text, r"\A\s+|\s+\z", "")
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("bigint"))


def parse_rfc3339(c: str | Column) -> Column:
    """RFC 3339 text (with or without fractional seconds, `Z` or an offset) as a UTC
    instant, cut to microseconds; anything unparseable gives null."""
    text = F.regexp_replace(col_of(c), r"(\.[0-9]{6})[0-9]+", "$1")
    return F.try_to_timestamp(text, F.lit(RFC3339_PATTERN))


def parse_utc_time(c: str | Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss` text read as UTC, or RFC 3339 text; else null."""
    text = col_of(c)
    return F.coalesce(
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(PLAIN_TIME_PATTERN + "XXX")),
        parse_rfc3339(text),
    )


def _utc_wall_clock(ts: Column) -> Column:
    # Shift the instant so that formatting in the session zone shows UTC wall time.
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_rfc3339_text(c: str | Column) -> Column:
    """An instant as RFC 3339 UTC text ending in `Z`, keeping microseconds."""
    return F.date_format(_utc_wall_clock(col_of(c)), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def utc_request_text(c: str | Column) -> Column:
    """An instant as the second-precision RFC 3339 text a search request carries."""
    return F.date_format(_utc_wall_clock(col_of(c)), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def utc_plain_text(c: str | Column) -> Column:
    """An instant as `yyyy-MM-dd HH:mm:ss` UTC text."""
    return F.date_format(_utc_wall_clock(col_of(c)), PLAIN_TIME_PATTERN)


def like_to_regex(pattern: str) -> str:
    """A SQL LIKE pattern as an anchored regular expression, with no escape character:
    `%` matches any run and `_` one character; everything else is literal."""
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append("\\Q" + ch + "\\E" if not ch.isalnum() else ch)
    return "(?s)\\A" + "".join(out) + "\\z"


def matches_like(c: str | Column, pattern: str) -> Column:
    """Case-sensitive whole-text SQL LIKE without an escape character."""
    return col_of(c).rlike(like_to_regex(pattern))


def json_object(text: str | Column) -> Column:
    """The variant of a text that is exactly one complete JSON object, else null.

    Spark's JSON readers stop after the first value and ignore what follows, so the
    text is parsed inside an array and inside an object: trailing content after the
    first value makes at least one of the two wrappers invalid.
    """
    t = col_of(text)
    in_array = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    starts_object = t.rlike(r"^[ \t\n\r]*\{")
    return F.when(in_array.isNotNull() & starts_object, F.try_variant_get(in_object, "$.v", "variant"))


def json_fields(obj: Column, names: list[str]) -> Column:
    """The named members of a JSON object as a struct of variants, read in one
    pass; absent members are null."""
    struct_type = "struct<" + ", ".join(f"`{n}`: variant" for n in names) + ">"
    return F.try_variant_get(obj, "$", struct_type)


def variant_kind(v: Column) -> Column:
    """The type name of a variant value (`STRING`, `BIGINT`, ...), null when absent."""
    return F.schema_of_variant(v)


def variant_string(v: Column) -> Column:
    """A value that must be a JSON string; any other type gives null."""
    return F.when(variant_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def variant_text(v: Column) -> Column:
    """A value as text: strings unescaped, other scalars as their JSON text."""
    return F.try_variant_get(v, "$", "string")


# The JSON text of a counter: digits, or digits in quotes.
_COUNTER_JSON = r'^([0-9]+|"[0-9]+")$'


def variant_counter(v: Column) -> Column:
    """A counter held as a JSON string of digits or a JSON integer: a non-negative
    64-bit integer with no sign, spaces or fraction; otherwise null.

    The value must be a string or an integer (a parsed ``12.0`` is a decimal)
    whose JSON text is digits: ``12`` and ``"12"`` pass, while ``-3``, ``12.0``,
    ``1e3``, ``" 12"``, ``true`` and ``null`` do not."""
    text = F.to_json(v)
    kind_ok = variant_kind(v).isin("STRING", "TINYINT", "SMALLINT", "INT", "BIGINT")
    return F.when(kind_ok & text.rlike(_COUNTER_JSON), F.regexp_replace(text, '"', "").try_cast("bigint"))


def _member(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def json_string(v: Column, path: str) -> Column:
    """A member that must be a JSON string; any other type gives null."""
    return variant_string(_member(v, path))


def json_text(v: Column, path: str) -> Column:
    """A member as text: strings unescaped, other scalars as their JSON text."""
    return variant_text(_member(v, path))


def json_counter(v: Column, path: str) -> Column:
    """A member read with the counter rule of ``variant_counter``."""
    return variant_counter(_member(v, path))


def tag_tokens(tags: str | Column) -> Column:
    """All comma-separated pieces of all elements of a tag list, as one array.

    Every comma splits, empty pieces are kept, text is not trimmed or folded.
    A null list gives null and an empty list an empty array; null elements give nothing.
    """
    present = F.filter(col_of(tags), lambda t: t.isNotNull())
    return F.flatten(F.transform(present, lambda t: F.split(t, ",", -1)))


def md5_unit_interval(key: Column, seed: int) -> Column:
    """A number in [0, 1) from the first 32 bits of md5('<seed>:<key>').

    It depends only on the key and the seed, so it is stable across partitioning,
    row order and engines.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
