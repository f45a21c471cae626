"""What the daily usage record cost, what to reserve, and what usage to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions.text import equals_ci
from costscope.functions.time import as_utc
from costscope.operators.asof import as_of_join

#: Kinds of resources by the kind of price that they have.
PRICE_KINDS = {"instance": "instance_type", "volume": "volume_type", "snapshot": "snapshot"}
ANY_TYPE = "*"
RESERVED_DAY = 24
OLD_SNAPSHOT_MONTHS = 18
IDLE_CPU = 10.0


def with_price(rows: DataFrame, prices: DataFrame, at: str = "day") -> DataFrame:
    """``rows`` with the ``price`` in force at the start of the day ``at``, null if there is none.

    ``rows`` have ``cloud_href, kind, type_name``. Volumes whose type has no
    price, and all snapshots, take the general price of their cloud.
    """
    kind = F.coalesce(*[F.when(F.col("kind") == k, F.lit(v)) for k, v in PRICE_KINDS.items()])
    rows = rows.withColumn("_kind", kind).withColumn("_at", F.col(at).cast("timestamp"))
    listed = prices.select("cloud_href", F.col("kind").alias("_kind"), F.col("name").alias("type_name"), "price", "valid_from")
    general = listed.where((F.col("type_name") == ANY_TYPE) & (F.col("_kind") != "instance_type")).drop("type_name") \
        .withColumnRenamed("price", "_general")
    own = as_of_join(rows, listed, ["cloud_href", "_kind", "type_name"], "_at", "valid_from")
    both = as_of_join(own, general, ["cloud_href", "_kind"], "_at", "valid_from")
    own_price = F.when(F.col("kind") != "snapshot", F.col("price"))
    return both.withColumn("price", F.coalesce(own_price, "_general")).drop("_kind", "_at", "_general")


def daily_costs(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Each resource and day once, with ``month``, ``price`` and ``cost``; a missing factor makes the cost 0."""
    once = usage.select("account_id", "cloud_href", "href", "kind", "type_name", "day", "status", "hours", "size", "cpu_max",
                        "created_at").distinct()
    amount = F.when(F.col("kind") == "instance", F.col("hours")).otherwise(F.col("size") / F.day(F.last_day("day")))
    return with_price(once, prices).withColumn("month", F.trunc("day", "month")) \
        .withColumn("cost", F.coalesce(F.col("price") * amount, F.lit(0.0)))


def cost_statement(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly costs per account, cloud and kind (level 0), with subtotals per cloud, account and month (1 to 3)."""
    keys = ["month", "account_id", "cloud_href", "kind"]
    # Costs are added up before the subtotals, which then expand a few rows only.
    base = daily_costs(usage, prices).groupBy(*keys).agg(
        F.sum("cost").alias("cost"), F.count_if(F.col("price").isNull()).alias("unpriced_rows"))
    return base.rollup(*keys).agg(
        F.bit_count(F.grouping_id()).cast("int").alias("level"), F.sum("cost").alias("cost"),
        F.sum("unpriced_rows").alias("unpriced_rows")).where(F.col("level") < len(keys)) \
        .select("level", *keys, "cost", "unpriced_rows")


def savings_trend(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Per account and month, the cost of idle instances, unattached volumes and old snapshots."""
    cost, kind = F.col("cost"), F.col("kind")
    free = (kind == "volume") & equals_ci("status", "available")
    old_from = F.add_months("month", 1 - OLD_SNAPSHOT_MONTHS).cast("timestamp")
    old = (kind == "snapshot") & (F.col("created_at") < old_from)
    resources = daily_costs(usage, prices).groupBy("account_id", "month", "kind", "href").agg(
        F.sum("cost").alias("cost"), F.max("cpu_max").alias("peak"), F.sum(F.when(free, cost)).alias("free"),
        F.sum(F.when(old, cost)).alias("old"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    idle = F.when((kind == "instance") & (F.col("peak") < IDLE_CPU), cost)
    months = resources.groupBy("account_id", "month").agg(
        total(idle).alias("idle_instance_cost"), total(F.col("free")).alias("unattached_volume_cost"),
        total(F.col("old")).alias("old_snapshot_cost")).withColumn(
        "total_cost", F.col("idle_instance_cost") + F.col("unattached_volume_cost") + F.col("old_snapshot_cost"))
    order = Window.partitionBy("account_id").orderBy("month")
    follows = F.lag("month").over(order) == F.add_months("month", -1)
    return months.withColumn("previous_cost", F.when(follows, F.lag("total_cost").over(order)))


def reservation_coverage(usage: DataFrame) -> DataFrame:
    """Per account, instance type and month, the instances that ran, and those that ran around the clock."""
    once = usage.where(F.col("kind") == "instance").select("account_id", "href", "type_name", "day", "hours").distinct()
    kind = F.coalesce(F.nullif("type_name", F.lit("")), F.lit("Unknown"))
    each = once.groupBy("account_id", kind.alias("instance_type"), F.trunc("day", "month").alias("month"), "href").agg(
        F.count_if(F.col("hours") > 0).alias("ran"), F.count_if(F.col("hours") >= RESERVED_DAY).alias("whole"))
    return each.groupBy("account_id", "instance_type", "month").agg(
        F.count_if(F.col("ran") > 0).alias("instances"),
        F.count_if(F.col("whole") == F.day(F.last_day("month"))).alias("full_month"))


def reservation_plan(usage: DataFrame, prices: DataFrame, start: str = "2024-04-01", end: str = "2024-07-01",
                     reserved_rate: float = 0.6) -> DataFrame:
    """How many instances of each type to reserve so that the range's usage would have cost least.

    The paid hours change direction only where a day's demand is a whole number
    of instances, so the best number is next to one of the days' demands.
    """
    days = (as_utc(end) - as_utc(start)).days
    rows = usage.where((F.col("kind") == "instance") & F.col("type_name").isNotNull()
                       & (F.col("day") >= F.lit(start).cast("date")) & (F.col("day") < F.lit(end).cast("date")))
    keys = ["account_id", "cloud_href", "type_name"]
    # One number per day of the range and type.
    demand = rows.select(*keys, "href", "day", "hours").distinct().groupBy(*keys, "day").agg(F.sum("hours").alias("hours")) \
        .where(F.col("hours") > 0).groupBy(*keys).agg(F.collect_list("hours").alias("demand"))

    def paid(n: Column) -> Column:
        beyond = F.aggregate("demand", F.lit(0.0), lambda total, h: total + F.greatest(h - n * RESERVED_DAY, F.lit(0.0)))
        return n * (reserved_rate * RESERVED_DAY * days) + beyond

    whole = F.transform("demand", lambda h: F.floor(h / RESERVED_DAY))
    choices = F.array_distinct(F.concat(F.array(F.lit(0).cast("long")), whole, F.transform(whole, lambda n: n + 1)))
    # Rounded, so that numbers that cost the same count as equal and the smallest wins.
    best = F.array_min(F.transform(choices, lambda n: F.struct(F.round(paid(n), 6).alias("hours"), n.alias("n"))))
    priced = with_price(demand.withColumn("kind", F.lit("instance")).withColumn("end", F.lit(end).cast("date"))
                        .withColumn("reserved", best["n"]), prices, "end")
    return priced.select(*keys, "reserved", (paid(F.lit(0)) * F.col("price")).alias("on_demand_cost"),
                         (paid(F.col("reserved")) * F.col("price")).alias("planned_cost"))


def usage_per_day(usage: DataFrame) -> DataFrame:
    """Running instance hours per account and day."""
    return usage.where(F.col("kind") == "instance").select("account_id", "href", "day", "hours").distinct() \
        .groupBy("account_id", "day").agg(F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"))


def seasonal_forecast(usage: DataFrame, start: str = "2024-06-01", days: int = 30, level_days: int = 7,
                      profile_weeks: int = 8) -> DataFrame:
    """Expected running hours per account and day: its recent level times the weekday's share of a usual week.

    Only days before ``start`` count. ``actual`` stands beside the forecast for comparison.
    """
    first = as_utc(start).date()
    daily = usage_per_day(usage)

    def since(n: int) -> Column:
        return (F.col("day") >= F.lit(first - dt.timedelta(days=n))) & (F.col("day") < F.lit(first))

    weekday = F.weekday("day")
    totals = daily.where(since(7 * profile_weeks)).groupBy("account_id").agg(
        F.sum("hours").alias("all"), F.sum(F.when(since(28), F.col("hours"))).alias("recent"),
        F.coalesce(F.sum(F.when(since(level_days), F.col("hours"))) / level_days, F.lit(0.0)).alias("level"),
        *[F.coalesce(F.sum(F.when(weekday == d, F.col("hours"))), F.lit(0.0)).alias(f"_{d}") for d in range(7)]) \
        .where(F.col("recent") > 0)
    ahead = F.sequence(F.lit(first), F.lit(first + dt.timedelta(days=days - 1)))
    share = F.get(F.array(*[f"_{d}" for d in range(7)]), weekday) * 7 / F.col("all")
    expected = totals.withColumn("day", F.explode(ahead)).select("account_id", "day", (F.col("level") * share).alias("forecast"))
    return expected.join(daily.withColumnRenamed("hours", "actual"), ["account_id", "day"], "left")
