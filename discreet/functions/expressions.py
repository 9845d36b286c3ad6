"""Scalar column expressions.

All inputs are ``Column`` objects or column names; all outputs are native
Spark expressions.  Missing values are SQL ``NULL`` throughout: sentinel
codes such as ``-999`` and floating ``NaN`` are turned into ``NULL`` first by
:func:`null_sentinel`, because Spark orders ``NaN`` above every number (so
``NaN >= 2`` would be true).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, NumericType, StringType

ColumnOrName = Column | str

# White space at either end of a text, as Python's str.strip() sees it:
# Unicode white space plus the ASCII information separators.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_sum(columns: Sequence[ColumnOrName]) -> Column:
    """Sum across columns, counting a missing cell as 0; all missing gives 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(_col(c), F.lit(0)) for c in columns])


def row_mean_fixed(columns: Sequence[ColumnOrName]) -> Column:
    """:func:`row_sum` divided by the number of items, answered or not."""
    return row_sum(columns) / F.lit(float(len(columns)))


def any_at_least(columns: Sequence[ColumnOrName], threshold: float) -> Column:
    """1 if any item reaches ``threshold``, else 0; missing items are ignored."""
    hit = reduce(lambda a, b: a | b, [_col(c) >= F.lit(threshold) for c in columns])
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def bin_values(
    c: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[str],
) -> Column:
    """Left-closed ``[lo, hi)`` bins; out of range or missing gives NULL.

    ``edges`` has one more entry than ``labels``; ``math.inf`` is allowed as
    the last edge.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("bin_values needs one more edge than labels")
    x = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = x >= F.lit(lo)
        if not math.isinf(hi):
            cond = cond & (x < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_values(
    c: ColumnOrName,
    bands: Sequence[tuple[float | None, float | None, bool, bool, object]],
    default: object = None,
) -> Column:
    """Range ladder; each band is ``(lo, hi, lo_closed, hi_closed, value)``.

    ``None`` as a bound means unbounded on that side.  The first matching
    band wins; no match (or a missing input) gives ``default``.
    """
    x = _col(c)
    expr = None
    for lo, hi, lo_closed, hi_closed, value in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & ((x >= F.lit(lo)) if lo_closed else (x > F.lit(lo)))
        if hi is not None:
            cond = cond & ((x <= F.lit(hi)) if hi_closed else (x < F.lit(hi)))
        cond = x.isNotNull() & cond
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default))


def recode_sets(
    c: ColumnOrName,
    groups: Sequence[tuple[Iterable[object], object]],
    keep_unmatched: bool = False,
) -> Column:
    """Map sets of codes to labels; other values are kept or become NULL."""
    x = _col(c)
    expr = None
    for values, label in groups:
        cond = x.isin(list(values))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(x if keep_unmatched else F.lit(None))


def replace_values(c: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Whole-value substitution; values not in ``mapping`` are kept."""
    x = _col(c)
    if not mapping:
        return x
    expr = None
    for old, new in mapping.items():
        cond = x == F.lit(old)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return expr.otherwise(x)


def strip_text(c: ColumnOrName) -> Column:
    """Remove outer white space, tabs and Unicode spaces included."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def normalize_text(c: ColumnOrName) -> Column:
    """Lower-case (Unicode-aware) and strip outer white space."""
    return strip_text(F.lower(_col(c)))


def split_multivalue(c: ColumnOrName, pattern: str = r"\s+and\s+|,\s*|/\s*") -> Column:
    """Split a list answer such as ``english and spanish`` into its parts.

    Empty parts are kept (``english,`` gives ``['english', '']``), and each
    part is stripped.  The pattern uses Unicode white space.
    """
    return F.transform(F.split(_col(c), "(?U)" + pattern, -1), strip_text)


def null_if_matches(c: ColumnOrName, pattern: str) -> Column:
    """NULL the whole cell if ``pattern`` matches anywhere in it."""
    x = _col(c)
    return F.when(~x.rlike("(?U)" + pattern), x)


def indicator(condition: Column, if_null: int = 0) -> Column:
    """0/1 flag from a boolean condition; an unknown condition gives ``if_null``."""
    return F.coalesce(condition.cast("int"), F.lit(if_null))


def null_sentinel(c: ColumnOrName, dtype: DataType, sentinel: int = -999) -> Column:
    """Turn the missing-value sentinel (and floating NaN) into NULL.

    The literal matches the column type: a number for numeric columns, the
    text ``'-999'`` for strings, so the comparison never needs a cast.
    """
    x = _col(c)
    if isinstance(dtype, FractionalType):
        return F.when(~F.isnan(x) & (x != F.lit(float(sentinel))), x)
    if isinstance(dtype, NumericType):
        return F.nullif(x, F.lit(sentinel).cast(dtype))
    if isinstance(dtype, StringType):
        return F.nullif(x, F.lit(str(sentinel)))
    return x


def text_of(c: ColumnOrName) -> Column:
    """Render a value as text: integers without a decimal point, NULL kept."""
    return _col(c).cast("string")


def round_half_even_ratio(numerator: ColumnOrName, denominator: ColumnOrName, places: int = 1) -> Column:
    """``numerator / denominator`` rounded to ``places`` decimals, exact halves to even.

    Both inputs are integers, so the rounding is done in exact integer
    arithmetic: ``0.15`` (3 / 20) rounds to ``0.2`` as a decimal half would.
    A zero or missing denominator gives NULL.
    """
    scale = 10**places
    num = _col(numerator).cast("long") * F.lit(scale)
    den = _col(denominator).cast("long")
    q = F.floor(num / den).cast("long")
    r = num - q * den
    twice = F.lit(2) * r
    rounded = (
        F.when(twice > den, q + 1)
        .when(twice < den, q)
        .otherwise(F.when(F.pmod(q, F.lit(2)) == 0, q).otherwise(q + 1))
    )
    return F.when(den > 0, rounded / F.lit(float(scale)))


def uniform_from_text(s: Column) -> Column:
    """A uniform value strictly between 0 and 1, derived from text ``s``.

    The first 13 hex digits of the MD5 digest of ``s`` are read as an integer
    ``h`` (52 bits), and the result is ``(h + 0.5) / 2**52``.  It depends only
    on ``s``, never on partitioning or row order.
    """
    h = F.conv(F.substring(F.md5(s), 1, 13), 16, 10).cast("long")
    return (h.cast("double") + F.lit(0.5)) / F.lit(4503599627370496.0)


def _noise_key(seed: str, column: str, step: int, key: Column, *extra: str) -> Column:
    parts = [F.lit(seed), F.lit(column), F.lit(str(step)), key.cast("string")]
    parts += [F.lit(e) for e in extra]
    return F.concat_ws("|", *parts)


def laplace_noise(seed: str, column: str, step: int, key: Column, scale: float = 1.0) -> Column:
    """Laplace(0, ``scale``) noise per row, reproducible from a secret seed.

    ``u = uniform(seed|column|step|key)`` and the noise is
    ``-scale * sign(u - 0.5) * ln(1 - 2 |u - 0.5|)``.
    """
    u = uniform_from_text(_noise_key(seed, column, step, key))
    d = u - F.lit(0.5)
    return F.lit(-scale) * F.signum(d) * F.log(F.lit(1.0) - F.lit(2.0) * F.abs(d))


def gaussian_noise(seed: str, column: str, step: int, key: Column, sigma: float = 1.0) -> Column:
    """Normal(0, ``sigma``) noise per row by the Box-Muller transform.

    ``u1`` and ``u2`` are uniforms of ``seed|column|step|key|1`` and ``|2``.
    """
    u1 = uniform_from_text(_noise_key(seed, column, step, key, "1"))
    u2 = uniform_from_text(_noise_key(seed, column, step, key, "2"))
    return F.lit(sigma) * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
