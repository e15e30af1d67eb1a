"""The demand forecast: its rows, what it learns from, and its error on the held-out year."""

import math
import os
from datetime import date

from strata.plans import marts
from strata.plans.forecast import add_months, demand_forecast, forecast_with_held_out_year, seasons
from strata.plans.warehouse import warehouse_for

SCHEMA = "StoreKey int, CategoryKey int, month date, quantity bigint, lines bigint"
CUT = date(2025, 3, 1)


def test_beats_the_same_month_of_the_year_before(spark, data_dir):
    rows = demand_forecast(spark, os.path.join(data_dir, "sf0.01")).collect()
    pairs = {(r.StoreKey, r.CategoryKey) for r in rows}
    assert len(rows) == len(pairs) * 15 == len({(r.StoreKey, r.CategoryKey, r.month) for r in rows})
    assert all(math.isfinite(r.forecast) and (r.actual is None) == (r.month >= CUT) for r in rows)
    wh = warehouse_for(spark, os.path.join(data_dir, "sf0.01"))
    sold = {}
    for r in marts.sales_lines(*(wh.current(t) for t in ("sales", "product", "store", "date"))).collect():
        key = (r.StoreKey, r.CategoryKey, r.OrderDate.replace(day=1))
        sold[key] = sold.get(key, 0) + (r.Quantity or 0)
    judged = [r for r in rows if r.month < CUT]
    assert all(r.actual == sold.get((r.StoreKey, r.CategoryKey, r.month), 0) for r in judged)
    year_before = sum((sold.get((r.StoreKey, r.CategoryKey, add_months(r.month, -12)), 0) - r.actual) ** 2 for r in judged)
    assert sum((r.forecast - r.actual) ** 2 for r in judged) < 0.8 * year_before


def test_later_months_do_not_change_the_held_out_forecasts(spark):
    past = [(s, c, add_months(CUT, -n), (s + n) % 5 + 1, 3) for s in (1, 2) for c in (None, 7) for n in range(13, 40)]
    late = [(1, 7, add_months(CUT, -2), 900, 40), (3, 7, add_months(CUT, -1), None, 1)]

    def held_out(rows):
        result = forecast_with_held_out_year(spark.createDataFrame(rows, SCHEMA), CUT).collect()
        return {(r.StoreKey, r.CategoryKey, r.month): r.forecast for r in result if r.month < CUT}

    before, after = held_out(past), held_out(past + late)
    assert len(before) == 48 and len(after) == 60  # a store that opened later has a forecast too
    assert before == {k: v for k, v in after.items() if k[0] != 3}


def test_without_history(spark):
    rows = forecast_with_held_out_year(spark.createDataFrame([(1, None, add_months(CUT, -1), 4, 1)], SCHEMA), CUT).collect()
    assert len(rows) == 15 and all(r.forecast is not None for r in rows)
    assert forecast_with_held_out_year(spark.createDataFrame([], SCHEMA), CUT).count() == 0


def test_seasons():
    totals = {add_months(date(2023, 1, 1), n): 24 if n % 12 == 11 else 12 for n in range(24)}
    found = seasons(totals, date(2025, 1, 1))
    assert math.isclose(found[12], 24 / 13) and math.isclose(found[1], 12 / 13)
