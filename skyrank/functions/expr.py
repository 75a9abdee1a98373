"""Column-level building blocks shared by every operator.

All helpers return ``Column`` expressions so Catalyst keeps them inside
whole-stage code generation; none of them uses a Python UDF.  They are
written to be safe under ANSI mode (Spark's default): divisions use
``try_divide`` and casts use ``try_cast``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

EPOCH_TEXT = "1970-01-01 00:00:00"
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_DAYS = r"^\s*\d{1,4}\.(?=\d+:\d+:\d+)"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keys_of(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


# ---------------------------------------------------------------- ranks

def avg_rank(c: str | Column, keys: str | Sequence[str]) -> Column:
    """Average 1-based rank of ``c`` ascending within ``keys``.

    Tied values share the mean of their positions (pandas ``method='average'``).
    Null values get no rank and do not take positions.
    """
    c = as_col(c)
    ordered = Window.partitionBy(*keys_of(keys)).orderBy(c.asc_nulls_last())
    peers = ordered.rangeBetween(Window.currentRow, Window.currentRow)
    value = F.rank().over(ordered) + (F.count(F.lit(1)).over(peers) - 1) / 2.0
    return F.when(c.isNotNull(), value)


def pct_rank(c: str | Column, keys: str | Sequence[str]) -> Column:
    """Average rank divided by the number of non-null values in the group."""
    c = as_col(c)
    n = F.count(c).over(Window.partitionBy(*keys_of(keys)))
    return F.try_divide(avg_rank(c, keys), n)


def trunc_int(c: Column) -> Column:
    """Truncate toward zero to int, like numpy ``astype(int)``."""
    return c.cast("int")


# ---------------------------------------------------------------- parsing

def parse_duration(c: str | Column, null_value: int = -1) -> Column:
    """Duration text to whole seconds.

    ``H:M:S`` -> h*3600+m*60+s; ``A:B`` -> a*60+b (minutes and seconds);
    plain number -> hours; null -> ``null_value``; anything else -> 0
    (this includes day-prefixed ``D.HH:MM:SS`` texts, whose first part is
    not an integer).
    """
    c = as_col(c)
    parts = F.split(c, ":")

    def part(i: int) -> Column:
        return F.trim(parts.getItem(i)).try_cast("int").cast("bigint")

    def is_int(i: int) -> Column:
        return parts.getItem(i).rlike(_INT_TEXT)

    n = F.size(parts)
    hms = part(0) * 3600 + part(1) * 60 + part(2)
    ms = part(0) * 60 + part(1)
    hours = (F.trim(c).try_cast("double") * 3600).try_cast("bigint")
    seconds = (
        F.when(c.isNull(), F.lit(null_value))
        .when(c.contains(":") & (n == 3) & is_int(0) & is_int(1) & is_int(2), hms)
        .when(c.contains(":") & (n == 2) & is_int(0) & is_int(1), ms)
        .when(c.contains(":"), F.lit(0))
        .otherwise(F.coalesce(hours, F.lit(0)))
    )
    return F.coalesce(seconds.try_cast("int"), F.lit(0))  # more seconds than an int holds are junk too


def duration_parses(c: str | Column) -> Column:
    """True when a duration text has one of the recognised shapes, days in front included."""
    c = F.regexp_replace(as_col(c), _DAYS, "")
    int_part = r"\s*[+-]?[0-9]+\s*"
    shaped = c.rlike(f"^{int_part}:{int_part}:{int_part}$") | c.rlike(f"^{int_part}:{int_part}$")
    number = (~c.contains(":")) & F.trim(c).try_cast("double").isNotNull() & ~F.isnan(F.trim(c).try_cast("double"))
    return c.isNotNull() & (shaped | number)


def readable_duration(c: str | Column) -> Column:
    """Like :func:`whole_duration`; null for text of no known shape."""
    return F.when(duration_parses(c), whole_duration(c))


def whole_duration(c: str | Column) -> Column:
    """Like :func:`parse_duration`, with the days of ``D.HH:MM:SS`` texts counted."""
    c = as_col(c)
    days = F.regexp_extract(c, r"^\s*(\d{1,4})\.(?=\d+:\d+:\d+)", 1).try_cast("int")
    time = F.regexp_replace(c, _DAYS, "")
    return parse_duration(time) + F.coalesce(days, F.lit(0)) * 86400


def epoch_seconds(c: str | Column) -> Column:
    """Wall-clock timestamp (or timestamp text) to epoch seconds; null if unparsable.

    Works on ``timestamp_ntz`` so the result does not depend on the session
    time zone.
    """
    c = as_col(c)
    return F.timestamp_diff("SECOND", F.lit(EPOCH_TEXT).cast("timestamp_ntz"), c.try_cast("timestamp_ntz"))


def parse_time(c: str | Column) -> Column:
    """Timestamp text to ``timestamp_ntz``; null when it does not parse."""
    return as_col(c).try_cast("timestamp_ntz")


def stable_hash(c: str | Column, missing: int = -1) -> Column:
    """31-bit hash of the text form: first 8 hex digits of md5, masked.

    Stable across processes and engines (unlike Python's salted ``hash``).
    """
    c = as_col(c)
    h = F.conv(F.substring(F.md5(c.cast("string")), 1, 8), 16, 10).cast("bigint")
    return F.when(c.isNull(), F.lit(missing).cast("bigint")).otherwise(
        h.bitwiseAND(F.lit(2147483647))
    )


def seeded_unit(c: str | Column, seed: int) -> Column:
    """Pseudo-random number in [0, 1) that depends only on ``c`` and ``seed``."""
    c = as_col(c).cast("string")
    h = F.conv(F.substring(F.md5(F.concat_ws("#", F.lit(str(seed)), c)), 1, 12), 16, 10)
    return h.cast("double") / float(16**12)


# ---------------------------------------------------------------- numbers

def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation as an aggregate; 0 when undefined.

    Undefined means fewer than two rows or a constant side.  Spark's
    ``corr`` fails under ANSI mode on constant input, so it is built from
    covariance and standard deviations.
    """
    x, y = as_col(x), as_col(y)
    both = x.isNotNull() & y.isNotNull()
    xx, yy = F.when(both, x), F.when(both, y)
    constant = (F.min(xx) == F.max(xx)) | (F.min(yy) == F.max(yy))
    r = F.try_divide(F.covar_pop(xx, yy), F.stddev_pop(xx) * F.stddev_pop(yy))
    return F.when(F.count(xx) < 2, 0.0).when(constant, 0.0).otherwise(F.coalesce(r, F.lit(0.0)))


def first_match(pairs: Sequence[tuple[Column, object]], default: object) -> Column:
    """Chained ``CASE WHEN``: the first true condition wins (like ``np.select``)."""
    out = None
    for cond, value in pairs:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if out is None else out.otherwise(d)


def flag(cond: Column) -> Column:
    """Boolean to 0/1 int, null treated as false."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def any_of(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


# ---------------------------------------------------------------- binning

def quantile_fractions(q: int) -> list[float]:
    return [i / q for i in range(q + 1)]


def qcut_code(c: str | Column, edges: Column) -> Column:
    """Equal-frequency bin code of ``c`` given sorted distinct ``edges``.

    Bins are right-closed with the lowest edge included, as ``pandas.qcut``:
    code = number of inner edges strictly below the value.  Null stays null.
    """
    c = as_col(c)
    inner = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
    code = F.aggregate(inner, F.lit(0), lambda acc, e: acc + (c > e).cast("int"))
    return F.when(c.isNotNull(), code)


def qcut_edges(c: str | Column, q: int, approx: bool = False, accuracy: int = 10000) -> Column:
    """Aggregate giving the distinct quantile edges 0, 1/q, ..., 1 of ``c``.

    The exact form interpolates linearly (pandas ``quantile``); the
    approximate form bounds memory on very large inputs.
    """
    c = as_col(c)
    fr = F.array(*[F.lit(f) for f in quantile_fractions(q)])
    if approx:
        return F.array_distinct(F.percentile_approx(c.cast("double"), fr, accuracy))
    return F.array_distinct(F.percentile(c.cast("double"), fr))


def equal_width_code(c: str | Column, lo: Column, hi: Column, k: int) -> Column:
    """Equal-width bin 0..k-1 between ``lo`` and ``hi`` (``pandas.cut(bins=k)``)."""
    c = as_col(c)
    width = F.try_divide(hi - lo, F.lit(float(k)))
    raw = F.ceil(F.try_divide(c - lo, width)) - 1
    return F.when(c.isNotNull(), F.least(F.lit(k - 1), F.greatest(F.lit(0), F.coalesce(raw, F.lit(0)))).cast("int"))


def right_closed_code(c: str | Column, edges: Sequence[float], include_lowest: bool = True) -> Column:
    """Bin code over fixed right-closed edges; null outside the edges."""
    c = as_col(c)
    pairs = []
    for i in range(1, len(edges)):
        lo, hi = edges[i - 1], edges[i]
        lower = (c >= lo) if (i == 1 and include_lowest) else (c > lo)
        pairs.append((lower & (c <= hi), i - 1))
    return first_match(pairs, F.lit(None).cast("int")).cast("int")
