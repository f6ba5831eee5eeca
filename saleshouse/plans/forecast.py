"""Forecasts of daily demand by exponential smoothing with a weekly season."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from saleshouse.functions.columns import date_literal

#: Days of a season, share of an error that level and season take over, days over which errors are reported.
WEEK, WEIGHT, REPORTED = 7, 0.05, 28


def smooth(units: list[float]) -> tuple[list[float], float]:
    """Forecasts for the week after the given days, and the mean absolute error of the last days' own forecasts."""
    level = sum(units[:WEEK]) / WEEK
    season = [y - level for y in units[:WEEK]]
    errors = []
    for day in range(WEEK, len(units)):
        error = units[day] - level - season[day % WEEK]
        season[day % WEEK] += WEIGHT * error
        level += WEIGHT * error
        errors.append(abs(error))
    last = errors[-REPORTED:]
    return [max(0.0, level + season[(len(units) + h) % WEEK]) for h in range(WEEK)], sum(last) / len(last)


def forecast_demand(fact: DataFrame, as_of) -> DataFrame:
    """Units per product on each of the seven days after ``as_of``, from its sales up to then; days without sales count as 0.

    Products first sold less than two weeks before have no forecast. Sales are added up per product and day first, so what
    meets per product is at most one number for each day.
    """
    end = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)[:10])
    day = F.to_date("sold_at")
    daily = (fact.where(F.col("product_id").isNotNull() & (day <= date_literal(end))).groupBy("product_id", day.alias("day"))
             .agg(F.sum("quantity").cast("double").alias("units")))
    ages = F.datediff(date_literal(end), "day")
    histories = (daily.groupBy("product_id").agg(F.max(ages).alias("age"), F.collect_list(ages).alias("ages"), F.collect_list("units").alias("units"))
                 .where(F.col("age") + 1 >= 2 * WEEK))

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for product, age, ages, sold in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                units = [0.0] * (age + 1)
                for before_end, amount in zip(ages, sold, strict=True):
                    units[age - before_end] = amount
                ahead, error = smooth(units)
                rows += [(product, end + dt.timedelta(days=h + 1), u, error) for h, u in enumerate(ahead)]
            if rows:
                columns = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.date32(), pa.float64(), pa.float64())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=["product_id", "forecast_date", "units", "mean_abs_error"])

    return histories.mapInArrow(forecast, "product_id long, forecast_date date, units double, mean_abs_error double")
