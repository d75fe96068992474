"""Scalar column expressions: parsing, cleaning, hashing and small-vector arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional point (or a point and
# digits), optional exponent. Anything else in a numeric field marks the row malformed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def extract_year(date: Column, default: int = 1900) -> Column:
    """Last four characters (the whole string when shorter) as a base-10 integer, else ``default``."""
    tail = F.when(F.length(date) > 4, F.substring(date, -4, 4)).otherwise(date)
    parsed = F.when(tail.rlike(r"^[+-]?[0-9]+\z"), tail.try_cast("int"))
    return F.coalesce(parsed, F.lit(default))


def strip_quotes(text: Column) -> Column:
    """Remove every double-quote character, inner ones too; nothing is trimmed."""
    return F.translate(text, '"', "")


def is_finite_decimal(text: Column) -> Column:
    """True when ``text`` is a decimal number that parses to a finite double."""
    value = text.try_cast("double")
    return text.rlike(DECIMAL_PATTERN) & value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def fill_missing(text: Column, marker: str = "?", fill: float = 0.0) -> Column:
    """``marker`` becomes ``fill``; a finite decimal becomes its double; anything else null."""
    return F.when(text == F.lit(marker), F.lit(fill)).when(is_finite_decimal(text), text.try_cast("double"))


def clamp_negative(value: Column) -> Column:
    """Negative values become 0.0, for models that need non-negative features."""
    return F.when(value < 0, F.lit(0.0)).otherwise(value)


def path_part(path: Column, from_end: int) -> Column:
    """Element ``from_end`` counted from the end of ``path`` split at '/' (1 = last); null when too short."""
    parts = F.split(path, "/")
    return F.when(F.size(parts) >= from_end, F.element_at(parts, -from_end))


def hash_fraction(seed: int, key: Column) -> Column:
    """First eight hex digits of md5('<seed>:<key>') read as an unsigned integer, divided by 2^32.

    A repeatable uniform number per key that does not depend on partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def timestamp_from_unix(seconds: Column) -> Column:
    """Seconds since 1970-01-01 00:00 UTC as a timestamp without zone (independent of the session zone)."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def flags_to_names(flags: Column, names: Sequence[str | None]) -> Column:
    """Names of the positions whose flag is 1, in position order.

    ``names[i]`` is the name of position ``i`` (None where the dictionary has no entry,
    which skips the position). Flags beyond the dictionary are skipped too.
    """
    lookup = F.array(*[F.lit(n).cast("string") for n in names]) if names else F.array().cast("array<string>")
    picked = F.transform(flags, lambda f, i: F.when(f == 1, F.get(lookup, i)))
    return F.filter(picked, lambda n: n.isNotNull())


def dot_literal(vector: Column, weights: Sequence[float]) -> Column:
    """Dot product of an array column with fixed weights, as one generated arithmetic expression."""
    terms = [F.get(vector, j) * F.lit(float(w)) for j, w in enumerate(weights) if w != 0.0]
    if not terms:
        return F.lit(0.0)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def sq_distance_literal(vector: Column, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance of an array column to a fixed point."""
    total = None
    for j, c in enumerate(centre):
        d = F.get(vector, j).cast("double") - F.lit(float(c))
        total = d * d if total is None else total + d * d
    return total if total is not None else F.lit(0.0)


def array_dot(a: Column, b: Column) -> Column:
    """Dot product of two array columns in double; null when lengths differ or an element is null."""
    prods = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    total = F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + x)
    ok = (F.size(a) == F.size(b)) & ~F.exists(a, lambda x: x.isNull()) & ~F.exists(b, lambda x: x.isNull())
    return F.when(ok, total)
