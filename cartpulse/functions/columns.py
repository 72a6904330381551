"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_or_expr(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that averages and medians skip it, as missing values should."""
    c = col_or_expr(c)
    return F.when(~F.isnan(c), c)


def safe_div(numerator: Column | str, denominator: Column | str, default: float | None = 0.0) -> Column:
    """numerator / denominator, ``default`` when the denominator is 0.

    Rules in order: a zero denominator gives ``default``; a NULL numerator or
    denominator gives NULL; else the quotient. The division itself is guarded,
    so ANSI mode never raises on a zero denominator.
    """
    n = col_or_expr(numerator).cast("double")
    d = col_or_expr(denominator).cast("double")
    return (
        F.when(d == 0, F.lit(default).cast("double"))
        .when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .otherwise(n / d)
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    micros = F.unix_micros(col_or_expr(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def week_start(d: Column | str) -> Column:
    """Monday on or before a date."""
    d = col_or_expr(d)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(col_or_expr(d), "month")


def clean_label(c: Column | str) -> Column:
    """Trimmed, lower-case text: ``' PRIOR'`` and ``'prior'`` are the same label."""
    return F.lower(F.trim(col_or_expr(c)))


def interpolated_quantile(c: Column | str, q: float | list[float]) -> Column:
    """Exact quantile with linear interpolation between closest ranks.

    For n sorted values the q-quantile sits at position 1 + q(n - 1). NULLs are
    ignored. Spark merges partial value -> count maps, so the final task of each
    group holds one entry per distinct value. The operators apply it to values
    with a bounded domain: whole-day gaps capped at 30 days, and means of them or
    of basket sizes over at most 100 orders per customer, so the map stays at a
    few hundred thousand entries however many customers there are. For an
    unbounded domain use ``F.percentile_approx``.
    """
    return F.percentile(col_or_expr(c), q)


def round_double(c: Column | str, digits: int = 6) -> Column:
    """Round for presentation; ``+ 0.0`` turns a rounded -0.0 into 0.0."""
    return F.round(col_or_expr(c), digits) + F.lit(0.0)
