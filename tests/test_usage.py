"""Costs, reservations and forecasts from the daily usage record: hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from costscope.operators.asof import as_of_join
from costscope.plans import usage
from costscope.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def used(spark, rows):
    """Usage rows from (account, resource, kind, type, day, status, hours, size, peak CPU, created)."""
    full = [(a, "c", href, kind, name, day, status, hours, size, peak, None, None, made)
            for a, href, kind, name, day, status, hours, size, peak, made in rows]
    return spark.createDataFrame(full, SCHEMAS["daily_usage"])


def prices(spark, *rows):
    return spark.createDataFrame([("c", kind, name, "", price, dt.datetime(*since, tzinfo=UTC)) for kind, name, price, since in rows],
                                 SCHEMAS["price_list"])


def test_each_row_meets_the_version_in_force(spark):
    rows = spark.createDataFrame([("a", t) for t in (0, 1, 2, 5, 9)] + [("b", 5), (None, 5)], "k string, t int")
    versions = spark.createDataFrame([("a", 1, "x"), ("a", 5, None), ("a", 7, "z"), (None, 0, "never")], "k string, s int, v string")
    got = as_of_join(rows, versions, ["k"], "t", "s").collect()
    assert sorted((r.k or "", r.t, r.v or "") for r in got) == [
        ("", 5, ""), ("a", 0, ""), ("a", 1, "x"), ("a", 2, "x"), ("a", 5, ""), ("a", 9, "z"), ("b", 5, "")]


def test_a_price_that_changes_within_the_month(spark):
    day = [dt.date(2024, 6, d) for d in range(1, 31)]
    rows = [("1", "/i", "instance", "m", d, "operational", 24.0, None, None, None) for d in day]
    rows += rows[:3] + [("1", "/v", "volume", "odd", day[0], None, None, 30, None, None),
                        ("2", "/s", "snapshot", None, day[0], None, None, 60, None, None),
                        ("2", "/j", "instance", None, day[0], None, 5.0, None, None, None)]
    listed = prices(spark, ("instance_type", "m", 1.0, (2024, 1, 1)), ("instance_type", "m", 2.0, (2024, 6, 16)),
                    ("volume_type", "*", 0.5, (2024, 1, 1)), ("snapshot", "*", 0.1, (2024, 6, 2)))
    got = usage.cost_statement(used(spark, rows), listed).collect()
    levels = {(r.level, r.account_id, r.kind): (r.cost, r.unpriced_rows) for r in got}
    machine, volume = 15 * 24 * 1.0 + 15 * 24 * 2.0, 30 * 0.5 / 30
    assert levels == {
        (0, "1", "instance"): (machine, 0), (0, "1", "volume"): (volume, 0), (0, "2", "snapshot"): (0, 1),
        (0, "2", "instance"): (0, 1), (1, "1", None): (machine + volume, 0), (1, "2", None): (0, 2),
        (2, "1", None): (machine + volume, 0), (2, "2", None): (0, 2), (3, None, None): (machine + volume, 2)}


def test_savings_of_a_month(spark):
    old, new = dt.datetime(2022, 12, 31, tzinfo=UTC), dt.datetime(2023, 1, 1, tzinfo=UTC)
    june, april = dt.date(2024, 6, 1), dt.date(2024, 4, 1)
    rows = [("1", "/idle", "instance", "m", june, None, 2.0, None, 9.9, None), ("1", "/idle", "instance", "m", dt.date(2024, 6, 2), None, 3.0, None, None, None),
            ("1", "/busy", "instance", "m", june, None, 9.0, None, 10.0, None), ("1", "/blind", "instance", "m", june, None, 9.0, None, None, None),
            ("1", "/v", "volume", None, june, "AVAILABLE", None, 30, None, None), ("1", "/v", "volume", None, dt.date(2024, 6, 2), "in-use", None, 30, None, None),
            ("1", "/old", "snapshot", None, june, None, None, 30, None, old), ("1", "/new", "snapshot", None, june, None, None, 30, None, new),
            ("1", "/v", "volume", None, dt.date(2024, 5, 1), "in-use", None, 31, None, None), ("1", "/v", "volume", None, dt.date(2024, 3, 1), "available", None, 31, None, None)]
    listed = prices(spark, ("instance_type", "m", 1.0, (2024, 1, 1)), ("volume_type", "*", 10.0, (2024, 1, 1)), ("snapshot", "*", 100.0, (2024, 1, 1)))
    got = {r.month.month: tuple(r)[2:] for r in usage.savings_trend(used(spark, rows), listed).collect()}
    assert april.month not in got
    assert got == {3: (0, 10.0, 0, 10.0, None), 5: (0, 0, 0, 0, None), 6: (5.0, 10.0, 100.0, 115.0, 0)}


def test_full_months_and_changed_types(spark):
    days = [dt.date(2024, 2, d) for d in range(1, 30)]
    rows = [("1", "/a", "instance", "m", d, None, 24.0, None, None, None) for d in days]
    rows += [("1", "/b", "instance", "m" if d.day < 9 else "", d, None, 24.0, None, None, None) for d in days]
    rows += [("1", "/c", "instance", "m", days[0], None, None, None, None, None)]
    got = {r.instance_type: (r.instances, r.full_month) for r in usage.reservation_coverage(used(spark, rows)).collect()}
    assert got == {"m": (2, 1), "Unknown": (1, 0)}


def test_reservations_pay_off_when_most_days_need_them(spark):
    days = [dt.date(2024, 4, d) for d in range(1, 11)]
    rows = [("1", f"/i{k}", "instance", "m", d, None, 24.0, None, None, None) for d in days for k in range(3 if d.day < 8 else 1)]
    rows += [("1", "/few", "instance", "rare", days[0], None, 24.0, None, None, None)]
    listed = prices(spark, ("instance_type", "m", 2.0, (2024, 1, 1)))
    got = {r.type_name: tuple(r)[3:] for r in usage.reservation_plan(
        used(spark, rows), listed, "2024-04-01", "2024-04-11").collect()}
    # Three machines on seven of ten days: each of them runs on more than 60 % of the days.
    assert got == {"m": (3, pytest.approx(2 * 24 * 24), pytest.approx(2 * 0.6 * 24 * 3 * 10)), "rare": (0, None, None)}


def test_forecast_error_and_rhythm(spark, sf_small):
    table = spark.read.parquet(f"{sf_small}/daily_usage.parquet")
    start = dt.date(2024, 6, 1)
    rows = usage.seasonal_forecast(table).collect()
    assert rows and all(r.forecast >= 0 for r in rows) and len({(r.account_id, r.day) for r in rows}) == len(rows)
    # The future changes no forecast.
    past = usage.seasonal_forecast(table.where(F.col("day") < F.lit(start))).collect()
    assert {(r.account_id, r.day): r.forecast for r in past} == {(r.account_id, r.day): r.forecast for r in rows}
    daily = {(r.account_id, r.day): r.hours for r in usage.usage_per_day(table).collect()}
    ours = repeated = 0.0
    for r in rows:
        if r.actual is not None:
            same_weekday = start + dt.timedelta(days=(r.day - start).days % 7 - 7)
            ours += abs(r.forecast - r.actual)
            repeated += abs(daily.get((r.account_id, same_weekday), 0.0) - r.actual)
    assert ours <= 1.2 * repeated
