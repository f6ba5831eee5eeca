"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

# Money is added exactly, in cents: summing doubles depends on the order of the additions.
# 26 digits before the point; sums keep 36.
CENTS = T.DecimalType(28, 2)

# Weekday labels in Portuguese, Sunday first (Spark's dayofweek numbers Sunday as 1).
WEEKDAY_LABELS = ("Dom", "Seg", "Ter", "Qua", "Qui", "Sex", "Sáb")

# Month labels in Portuguese, January first.
MONTH_LABELS = ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez")

# Customer age bands: upper bounds (exclusive) and labels; everything else, null included, is 60+.
AGE_BANDS = ((20, "<20"), (30, "20-29"), (40, "30-39"), (50, "40-49"), (60, "50-59"))
AGE_BAND_REST = "60+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: str | Column) -> Column:
    """A money value as an exact decimal with two places (null, and so left out of sums, when it is not finite)."""
    return col(c).try_cast(CENTS)


def money_sum(c: str | Column) -> Column:
    """Sum of a money column, added exactly in cents and returned as double."""
    return F.sum(cents(c)).cast("double")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as double; null when the denominator is 0 or either side is null."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def age_band(age: str | Column) -> Column:
    out = None
    for upper, label in AGE_BANDS:
        cond = col(age) < upper
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(AGE_BAND_REST)


def weekday_position(ts: str | Column) -> Column:
    """1 for Sunday to 7 for Saturday."""
    return F.dayofweek(col(ts))


def year_month(ts: str | Column) -> Column:
    return F.date_format(col(ts), "yyyy-MM")


def english_weekday(ts: str | Column) -> Column:
    """Three-letter English day name, Mon to Sun."""
    return F.date_format(col(ts), "E")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a datetime or a ``yyyy-MM-dd HH:mm:ss[.ffffff]`` string."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast(T.TimestampNTZType())


def date_literal(value) -> Column:
    text = value if isinstance(value, str) else value.isoformat()
    return F.lit(text).cast(T.DateType())
