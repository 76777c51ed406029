"""Daily sales per store, forecast four weeks ahead.

A store's forecast for a day is its recent daily sales times the weekday's factor.
The factor is the store's own, drawn towards that of all stores where the store has
sold on few days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.schemas import SUM_MONEY
from tillwise.session import work_dir

HORIZON = 28
#: Weeks that the forecast learns from.
WEEKS = 12
#: Weeks of sales after which a store's own weekday factor counts as much as that of all stores.
OWN_WEIGHT = 8


def fit_weekdays(daily: DataFrame, as_of: dt.date, weeks: int = WEEKS) -> DataFrame:
    """Expected sales per store and weekday, from the last ``weeks`` weeks up to ``as_of``.

    ``daily`` has ``store_id``, ``sales_date`` and ``sales``.  A day without lines is
    a day without sales, from the week of the store's first sale on.  Every store with
    a line up to ``as_of`` gets all seven weekdays.
    """
    past = daily.where(F.col("sales_date") <= F.lit(as_of))
    age = F.datediff(F.lit(as_of), "sales_date")
    stores = past.groupBy("store_id").agg(F.least(F.floor(F.max(age) / 7) + 1, F.lit(weeks)).alias("seen"))
    recent = past.where(age < 7 * weeks).groupBy("store_id", F.dayofweek("sales_date").alias("weekday")).agg(F.sum("sales").cast("double").alias("sales"))
    every = stores.select("store_id", "seen", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday"))
    table = every.join(recent, ["store_id", "weekday"], "left").fillna(0.0, ["sales"])
    level = F.sum("sales").over(Window.partitionBy("store_id")) / (7 * F.col("seen"))
    table = table.select("store_id", "weekday", "seen", (F.col("sales") / F.col("seen")).alias("mean"), level.alias("level"))
    common = table.groupBy("weekday").agg((F.try_divide(F.sum("mean"), F.sum("level"))).alias("common"))
    own = F.col("seen") / (F.col("seen") + OWN_WEIGHT)
    expected = own * F.col("mean") + (1 - own) * F.col("level") * F.coalesce("common", F.lit(1.0))
    return table.join(F.broadcast(common), "weekday").select("store_id", "weekday", expected.alias("forecast_sales"))


def store_sales_forecast(enriched: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Forecast and actual sales of every store for each of the 28 days after ``as_of``.

    ``as_of`` is 28 days before the latest sale by default.  Nothing later is used for
    the forecast.  Stores without a line up to ``as_of`` are left out.
    """
    work_dir(enriched.sparkSession)
    daily = enriched.groupBy("store_id", "sales_date").agg(F.sum("total_cost").cast(SUM_MONEY).alias("sales")).checkpoint()
    if as_of is None:
        latest = daily.agg(F.max("sales_date")).first()[0] or dt.date.today()
        as_of = latest - dt.timedelta(HORIZON)
    days = F.sequence(F.date_add(F.lit(as_of), 1), F.date_add(F.lit(as_of), HORIZON))
    own_days = F.filter(days, lambda day: F.dayofweek(day) == F.col("weekday"))
    ahead = fit_weekdays(daily, as_of).select("store_id", F.explode(own_days).alias("sales_date"), "forecast_sales")
    return ahead.join(daily, ["store_id", "sales_date"], "left").select(
        "store_id",
        "sales_date",
        "forecast_sales",
        F.coalesce("sales", F.lit(0)).cast(SUM_MONEY).alias("actual_sales"),
    )
