"""Price index, forecasts and the figures behind them, on made-up sales."""

from __future__ import annotations

import math
import random
from datetime import datetime

import numpy as np
import pytest

from deedstream.operators.valuation import forecast_errors, forecast_prices, repeat_sales_index

PAIRS = "sale_date timestamp_ntz, sale_price double, prev_sale_date timestamp_ntz, prev_sale_price double"


def test_index_is_the_least_squares_solution_of_the_largest_set(spark):
    rng, rows = random.Random(3), []
    for _ in range(60):
        a, b = sorted(rng.sample(range(1, 10), 2))
        rows.append((datetime(2020, b, 9), rng.uniform(2e3, 9e5), datetime(2020, a, 2), rng.uniform(2e3, 9e5)))
    used = list(rows)
    rows += [(datetime(2011, 3, 1), 5e4, datetime(2011, 1, 1), 4e4), (datetime(2020, 3, 5), 5e4, datetime(2020, 3, 1), 4e4), (datetime(2020, 12, 5), 900.0, datetime(2020, 3, 1), 4e4)]
    design, rises = np.zeros((len(used), 10)), np.zeros(len(used))
    for i, (date, price, before, old) in enumerate(used):
        design[i, date.month] += 1
        design[i, before.month] -= 1
        rises[i] = math.log(price / old)
    levels = np.linalg.lstsq(np.delete(design, [0, 1], axis=1), rises, rcond=None)[0]
    got = {r.month.month: r for r in repeat_sales_index(spark.createDataFrame(rows, PAIRS)).collect()}
    assert sorted(got) == list(range(1, 10)) and {r.month.year for r in got.values()} == {2020}
    assert [got[m].price_index for m in range(1, 10)] == pytest.approx([100, *100 * np.exp(levels)])
    assert got[1].pairs == sum(1 in (r[0].month, r[2].month) for r in used)


def test_no_pairs_give_no_index(spark):
    assert repeat_sales_index(spark.createDataFrame([], PAIRS)).isEmpty()


def test_forecast_learns_level_trend_and_season_from_the_past_only(spark):
    rng, rows = random.Random(4), []
    for zip_code, level in (("10001", 12.0), ("10002", 13.0), ("10003", 11.0)):
        for t in range(48):
            month = datetime(2020 + t // 12, t % 12 + 1, 1)
            log = level + 0.01 * t + 0.2 * (t % 12 in (5, 6)) + rng.gauss(0, 0.03)
            rows.append((zip_code, month, 20, math.exp(log)))
    rows += [("10009", datetime(2022, m, 1), 1, 5e5) for m in range(1, 13)]
    schema = "zip_code string, month timestamp_ntz, sales_count bigint, median_price double"
    monthly = spark.createDataFrame(rows, schema)
    forecast = forecast_prices(monthly, datetime(2023, 1, 1))
    got = {(r.zip_code, r.month): r.forecast_price for r in forecast.collect()}
    assert len(got) == 36 and min(got.values()) > 0
    errors = forecast_errors(forecast, monthly).first()
    assert errors.rows == 36 and errors.forecast_error < 0.05 < errors.naive_error
    past = forecast_prices(monthly.where("month < '2023-01-01'"), datetime(2023, 1, 1))
    assert {(r.zip_code, r.month): r.forecast_price for r in past.collect()} == pytest.approx(got)
