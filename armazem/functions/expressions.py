"""Column expressions shared by the operators.

Every function returns a :class:`~pyspark.sql.Column` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and one or more ASCII digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# An optional sign, digits with at most one decimal point and at least one
# digit, and an optional exponent. Rejects NaN, Infinity, '$', '1,5' and ''.
NUMERIC_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Formats a text date may be written in, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "yyyyMMdd")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def attribute_text(columns: Iterable[str | Column]) -> Column:
    """Tracked values as text: dates ``yyyy-MM-dd``, decimals with their scale, NULL empty, joined by ``|``."""
    return F.concat_ws("|", *[F.coalesce(col(c).cast("string"), F.lit("")) for c in columns])


def attribute_digest(columns: Iterable[str | Column]) -> Column:
    """Change-detection digest: MD5 (16 bytes) of the tracked values as text.

    The text is used exactly as stored, so case, spaces and Unicode form all count.
    """
    return F.unhex(F.md5(attribute_text(columns)))


def is_integer_text(text: Column) -> Column:
    """True when the text is an optional sign followed by ASCII digits."""
    return text.rlike(INTEGER_PATTERN)


def is_numeric_text(text: Column) -> Column:
    """True when the text is a plain decimal number with optional exponent."""
    return text.rlike(NUMERIC_PATTERN)


def parse_text_date(text: Column, formats: Iterable[str] = DATE_FORMATS) -> Column:
    """The date a text denotes in one of ``formats``, parsed strictly, or NULL.

    Each format must match the whole text (same length) and name a real day.
    """
    attempts = []
    for fmt in formats:
        width = len(fmt)
        attempts.append(F.when(F.length(text) == width, F.try_to_date(text, fmt)))
    return F.coalesce(*attempts)


def date_key(date: Column) -> Column:
    """The integer ``yyyyMMdd`` key of a date."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def key_to_date(key: Column) -> Column:
    """The date an integer ``yyyyMMdd`` key names, or NULL if it names none."""
    text = key.cast("string")
    return F.when(F.length(text) == 8, F.try_to_date(text, "yyyyMMdd"))


def minute_boundaries(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (both truncated)."""
    return F.timestamp_diff(
        "MINUTE", F.date_trunc("minute", start), F.date_trunc("minute", end))


def share_percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as a double, 0 when ``whole`` is 0."""
    return F.when(whole == 0, F.lit(0.0)).otherwise(
        part.cast("double") / whole.cast("double") * F.lit(100.0))


def grade_share(share: Column, warn_up_to: float) -> Column:
    """'OK' at 0, 'ATENÇÃO' above 0 up to ``warn_up_to``, 'CRÍTICO' above."""
    return (F.when(share == 0, F.lit("OK"))
            .when(share <= F.lit(warn_up_to), F.lit("ATENÇÃO"))
            .otherwise(F.lit("CRÍTICO")))


def timestamp_literal(value) -> Column:
    """A zone-less timestamp literal, independent of the Python process zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value) -> Column:
    return F.lit(value.isoformat()).cast("date")
