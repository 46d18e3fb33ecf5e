"""What properties are worth: a repeat-sales index, comparable sales, prices that don't fit,
and price forecasts."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedstream.functions.parsing import month_start
from deedstream.operators.median import grouped_median
from deedstream.schema import SALE_KEY

# Prices up to this are token transfers, not sales on the market.
TOKEN_PRICE = 1_000


def repeat_sales_index(pairs: DataFrame) -> DataFrame:
    """``month, pairs, price_index``: price levels that explain the ratios of repeat sales best.

    ``pairs`` has ``sale_date, sale_price, prev_sale_date, prev_sale_price``. Every pair
    links two months; the levels are the least-squares solution over the largest set of
    linked months (of equal ones, that with the earliest month), whose first month is 100.
    Spark sums the pairs by their two months. Only these sums are solved in one place: their
    number depends on the length of the calendar, not on the number of sales.
    """
    market = pairs.where((F.col("sale_price") > TOKEN_PRICE) & (F.col("prev_sale_price") > TOKEN_PRICE))
    logs = market.select(month_start(F.col("prev_sale_date")).alias("a"), month_start(F.col("sale_date")).alias("b"), F.log(F.col("sale_price") / F.col("prev_sale_price")).alias("rise"))
    sums = logs.where("a != b").groupBy("a", "b").agg(F.count("*").alias("n"), F.sum("rise").alias("rise")).collect()
    near: dict[datetime, set] = {}
    for s in sums:
        near.setdefault(s.a, set()).add(s.b)
        near.setdefault(s.b, set()).add(s.a)
    months, seen = [], set()
    for first in sorted(near):
        found, ahead = set(), {first} - seen
        while ahead:
            found |= ahead
            ahead = {m for a in ahead for m in near[a]} - found
        seen |= found
        months = max(months, sorted(found), key=len)
    place = {m: i for i, m in enumerate(months)}
    links, rises = np.zeros((len(months), len(months))), np.zeros(len(months))
    for s in sums:
        if s.a in place:
            a, b = place[s.a], place[s.b]
            links[[a, b], [a, b]] += s.n
            links[[a, b], [b, a]] -= s.n
            rises[[a, b]] += -s.rise, s.rise
    level = np.append(0.0, np.linalg.solve(links[1:, 1:], rises[1:])) if months else rises
    rows = [(m, int(links[i, i]), float(100 * np.exp(level[i]))) for m, i in place.items()]
    return pairs.sparkSession.createDataFrame(rows, "month timestamp_ntz, pairs bigint, price_index double")


def comparable_estimates(sales: DataFrame, comparables: int = 10) -> DataFrame:
    """Each sale's price as its latest earlier comparables suggest it.

    ``sales`` has the sale key, ``zip_code, building_class, area, ppsf``. Comparables share
    ZIP and building class and were sold strictly earlier; of one date, those with the
    smallest block, lot and price come first. All sales of a date have the same comparables,
    so these are found once per ZIP, class and date: every date keeps its first few sales,
    and takes the latest few of the dates before it. A busy ZIP thus never meets in one task
    as a whole, only its dates do.
    """
    group, order = ["zip_code", "building_class"], ["block", "lot", "sale_price"]
    sales = sales.where(F.col("zip_code").isNotNull() & F.col("building_class").isNotNull())
    place = F.row_number().over(Window.partitionBy(*group, "sale_date").orderBy(*order))
    firsts = sales.select(*group, "sale_date", "ppsf", place.alias("place")).where(F.col("place") <= comparables)
    # The smallest structs are the latest sales.
    sale = F.struct((-F.unix_micros(F.col("sale_date").cast("timestamp"))).alias("age"), "place", "sale_date", "ppsf")
    dates = firsts.groupBy(*group, "sale_date").agg(F.collect_list(sale).alias("sold"))
    before = Window.partitionBy(*group).orderBy("sale_date").rowsBetween(-comparables, -1)
    latest = F.slice(F.sort_array(F.flatten(F.collect_list("sold").over(before))), 1, comparables)
    dates = dates.select(*group, "sale_date", latest.alias("latest"))
    n, ppsf = F.size("latest"), F.sort_array(F.transform("latest", lambda s: s["ppsf"]))
    middle = F.when(n > 0, (F.get(ppsf, F.floor((n - 1) / 2)) + F.get(ppsf, F.floor(n / 2))) / 2)
    known = dates.select(
        *group, "sale_date", n.cast("bigint").alias("comparables"),
        F.array_min(F.transform("latest", lambda s: s["sale_date"])).alias("oldest_date"), middle.alias("comparable_ppsf"),
    )
    estimate = F.col("comparable_ppsf") * F.col("area")
    return sales.join(known, [*group, "sale_date"]).select(
        "block", "lot", "sale_date", "sale_price", *group, "area", "comparables", "oldest_date", "comparable_ppsf",
        estimate.alias("estimated_price"), (estimate / F.col("sale_price")).alias("estimate_ratio"),
    )


def unusual_prices(sales: DataFrame, limit: float = 3.5) -> DataFrame:
    """How far each price lies from its market, the sales of one ZIP and year.

    The score is the distance of the price's logarithm from the market's median, in median
    distances scaled to standard deviations; a market without any spread has none. Null
    ZIPs have no market.
    """
    market = ["zip_code", "year"]
    rows = sales.where(F.col("zip_code").isNotNull()).select(*SALE_KEY, "zip_code", F.year("sale_date").alias("year"), F.log("sale_price").alias("log"))
    rows = rows.join(grouped_median(rows, market, "log", "market_sales", "middle"), market)
    rows = rows.withColumn("distance", F.abs(F.col("log") - F.col("middle")))
    rows = rows.join(grouped_median(rows, market, "distance", "n", "spread"), market)
    score = F.when(F.col("spread") > 0, F.lit(0.6745) * (F.col("log") - F.col("middle")) / F.col("spread"))
    return rows.select(
        *SALE_KEY, "zip_code", "market_sales", F.exp("middle").alias("market_price"), score.alias("score"),
        F.coalesce(F.abs(score) > limit, F.lit(False)).alias("unusual"),
    )


def forecast_prices(zip_monthly: DataFrame, first_month: datetime, horizon: int = 12, fewest: int = 24) -> DataFrame:
    """``zip_code, month, forecast_price`` for ``horizon`` months from ``first_month`` on.

    Only earlier months are learned from; ZIPs with fewer than ``fewest`` of them have no
    forecast. A ZIP's log price is its own level plus a trend and a season that all ZIPs
    share, since one ZIP alone has too few sales to tell them from chance. The level weighs
    months by their sales and halves the weight every year.
    """
    month_number = F.year("month") * 12 + F.month("month")
    start = first_month.year * 12 + first_month.month
    known = zip_monthly.where(F.col("month") < F.lit(first_month).cast("timestamp_ntz")).select(
        "zip_code", "sales_count", F.log("median_price").alias("log"), (month_number - start).alias("t"), F.month("month").alias("season"))
    own = Window.partitionBy("zip_code")
    known = known.withColumn("months", F.count("*").over(own)).where(F.col("months") >= fewest)
    known = known.withColumn("dy", F.col("log") - F.avg("log").over(own)).withColumn("dt", F.col("t") - F.avg("t").over(own))
    trend = known.agg(F.sum(F.col("dy") * F.col("dt") * F.col("sales_count")) / F.sum(F.col("dt") ** 2 * F.col("sales_count"))).first()[0] or 0.0
    seasons = known.groupBy("season").agg((F.sum((F.col("dy") - trend * F.col("dt")) * F.col("sales_count")) / F.sum("sales_count")).alias("effect"))
    weight = F.col("sales_count") * F.pow(F.lit(2.0), F.col("t") / 12)
    level = F.sum((F.col("log") - trend * F.col("t") - F.col("effect")) * weight) / F.sum(weight)
    levels = known.join(seasons, "season").groupBy("zip_code").agg(level.alias("level"))
    ahead = levels.select("zip_code", "level", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("t"))
    month = F.add_months(F.lit(first_month).cast("date"), F.col("t")).cast("timestamp_ntz")
    ahead = ahead.withColumn("month", month).withColumn("season", F.month("month")).join(seasons, "season", "left")
    price = F.exp(F.col("level") + trend * F.col("t") + F.coalesce("effect", F.lit(0.0)))
    return ahead.select("zip_code", "month", price.alias("forecast_price"))


def forecast_errors(forecast: DataFrame, zip_monthly: DataFrame) -> DataFrame:
    """``rows, forecast_error, naive_error``: mean absolute log errors of the forecast, and of
    taking the price of twelve months before, where both prices are known."""
    now = zip_monthly.select("zip_code", "month", F.log("median_price").alias("now"))
    past = zip_monthly.select("zip_code", F.add_months(F.col("month").cast("date"), 12).cast("timestamp_ntz").alias("month"), F.log("median_price").alias("past"))
    both = forecast.join(now, ["zip_code", "month"]).join(past, ["zip_code", "month"])
    return both.agg(F.count("*").alias("rows"), F.avg(F.abs(F.log("forecast_price") - F.col("now"))).alias("forecast_error"),
                    F.avg(F.abs(F.col("past") - F.col("now"))).alias("naive_error"))
