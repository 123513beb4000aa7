"""The calendar dimension: one generated row per day, keyed YYYYMMDD.

The calendar spans every day from the first order date to the same day one year
after the last (29 February maps to 28 February), both inclusive. Extending it
adds missing days at either end or in gaps and never removes one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starspark.functions.calendar import calendar_sql

HORIZON_MONTHS = 12


def span_days(lo: Column, hi: Column, horizon_months: int = HORIZON_MONTHS) -> Column:
    """Every day from ``lo`` to ``hi`` plus the horizon; NULL when either is NULL."""
    return F.sequence(lo, F.add_months(hi, horizon_months), F.expr("interval 1 day"))


def date_spine(orders: DataFrame, date_col: str = "order_date", horizon_months: int = HORIZON_MONTHS) -> DataFrame:
    """One row (``date``) per calendar day covered by the orders; none without orders."""
    bounds = orders.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return spine_between(bounds, horizon_months)


def spine_between(bounds: DataFrame, horizon_months: int = HORIZON_MONTHS) -> DataFrame:
    """Days of a one-row DataFrame of bounds ``lo``, ``hi``."""
    return bounds.select(F.explode(span_days(F.col("lo"), F.col("hi"), horizon_months)).alias("date"))


def calendar_attributes(dates: DataFrame, locale: str = "sv") -> DataFrame:
    """The eleven date-dimension columns for a DataFrame of ``date``."""
    return dates.selectExpr(*calendar_sql("date", locale))


def missing_days(spine: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Days of ``spine`` that ``dim_date`` does not hold yet."""
    return spine.join(dim_date.select("date"), "date", "left_anti")

