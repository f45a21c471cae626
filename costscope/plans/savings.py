"""What could be deleted, parked or made smaller: volumes, snapshots, instances and WorkSpaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions.memory import memory_bytes
from costscope.functions.text import equals_ci
from costscope.functions.time import in_range, ts_lit
from costscope.operators.filters import filter_unattached
from costscope.operators.metrics import AGENT_FIELDS, CPU_IDLE, select_samples
from costscope.operators.versions import RESOURCE_KEY, latest_version
from costscope.plans.common import AS_OF, RANGE_END, RANGE_START, minus_days
from costscope.plans.compute import utilization_rows
from costscope.plans.storage import scoped_snapshots

# Age bands of snapshots: from how many whole days on each one holds.
AGE_BANDS = [(1095, "older"), (365, "1-3 years"), (90, "90-365 days")]


def volume_idle_days(volumes: DataFrame, status_log: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per unattached volume, since when it has been unattached without a break, and for how many days.

    The volume's status is followed back over its exports. ``change_seen`` is
    false if no other status is on record, so that the volume may have been
    idle for longer.
    """
    current = filter_unattached(latest_version(volumes)).select(
        *RESOURCE_KEY, "cloud_href", "size", F.col("exported_at").alias("_last"))
    # Where both tables know an export, the volume table counts.
    known = volumes.select(*RESOURCE_KEY, "exported_at", F.lit(1).alias("_rank"), "status").unionByName(
        status_log.select(*RESOURCE_KEY, "exported_at", F.lit(0).alias("_rank"), "status"))
    versions = known.groupBy(*RESOURCE_KEY, "exported_at").agg(F.max(F.struct("_rank", "status")).alias("_v"))
    versions = versions.join(current, list(RESOURCE_KEY)).where(F.col("exported_at") <= F.col("_last"))
    idle = F.coalesce(equals_ci(F.col("_v.status"), "available"), F.lit(False))
    # A window holds one volume's exports.
    broken = F.max(F.when(~idle, F.col("exported_at"))).over(Window.partitionBy(*RESOURCE_KEY))
    run = versions.withColumn("_broken", broken).where(F.col("_broken").isNull() | (F.col("exported_at") > F.col("_broken")))
    since = run.groupBy(*RESOURCE_KEY, "cloud_href", "size", "_broken").agg(F.min("exported_at").alias("idle_since"))
    return since.select("account_id", "cloud_href", "href", "size", "idle_since",
                        F.datediff(F.to_date(ts_lit(as_of)), F.to_date("idle_since")).alias("idle_days"),
                        F.col("_broken").isNotNull().alias("change_seen"))


def snapshot_age_profile(accounts, clouds, snapshots, as_of=AS_OF) -> DataFrame:
    """Count and gigabytes of the owned snapshots of each account and cloud, by age band."""
    band = F.when(F.col("created_at").isNull(), "unknown")
    for days, name in AGE_BANDS:
        band = band.when(F.col("created_at") <= ts_lit(minus_days(as_of, days)), name)
    rows = scoped_snapshots(accounts, clouds, snapshots).withColumn("age_band", band.otherwise("under 90 days"))
    return rows.groupBy("account_id", "cloud_href", "cloud", "age_band").agg(
        F.count(F.lit(1)).alias("snapshots"), F.sum("size").alias("gigabytes"))


def snapshot_retention_plan(accounts, clouds, snapshots, keep: int = 2) -> DataFrame:
    """Usable snapshots beyond the newest ``keep`` of their volume; those still being taken are left alone."""
    usable = F.lower("state").isin("completed", "available") & F.col("created_at").isNotNull() \
        & F.col("parent_volume_href").isNotNull()
    newest = Window.partitionBy("account_id", "cloud_href", F.lower("parent_volume_href")) \
        .orderBy(F.col("created_at").desc(), F.col("href").desc())
    return scoped_snapshots(accounts, clouds, snapshots).where(usable) \
        .withColumn("position", F.row_number().over(newest)).where(F.col("position") > keep) \
        .select("account_id", "cloud_href", "href", "parent_volume_href", "created_at", "size", "position")


def parking_schedule(samples: DataFrame, threshold: float = 10.0, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Blocks of hours in the week in which an instance never reached ``threshold`` percent CPU."""
    hours = select_samples(samples, "agent", [CPU_IDLE], start, end, columns=AGENT_FIELDS).groupBy(
        "account_id", "resource_id", (F.weekday("ts") + 1).alias("weekday"), F.hour("ts").alias("hour")) \
        .agg((F.lit(100.0) - F.min("value")).alias("cpu_max")).where(F.col("cpu_max") < threshold)
    # Within a block, hour and row number rise together. A window holds at most 24 hours.
    day = Window.partitionBy("account_id", "resource_id", "weekday").orderBy("hour")
    return hours.withColumn("_block", F.col("hour") - F.row_number().over(day)) \
        .groupBy("account_id", "resource_id", "weekday", "_block").agg(
            F.min("hour").alias("start_hour"), (F.max("hour") + 1).alias("end_hour"), F.max("cpu_max").alias("cpu_max")) \
        .drop("_block")


def workspace_running_mode(aws: DataFrame, samples: DataFrame, as_of=AS_OF, days: int = 30, monthly_fee: float = 30.0,
                           base_fee: float = 10.0, hour_fee: float = 0.25) -> DataFrame:
    """Per WorkSpace, hours with a connected user and the cheaper billing mode; nulls if it reported nothing."""
    known = aws.where(F.col("kind") == "workspace").select("region", F.col("resource_id").alias("workspace_id")).distinct()
    hours = samples.where((F.col("source") == "cloudwatch") & (F.col("metric") == "UserConnected")
                          & in_range("ts", minus_days(as_of, days), as_of) & F.col("value").isNotNull()) \
        .groupBy("region", F.col("resource_id").alias("workspace_id"), F.date_trunc("hour", "ts").alias("hour")) \
        .agg(F.max(F.col("value") > 0).cast("long").alias("connected"))
    used = hours.groupBy("region", "workspace_id").agg(F.sum("connected").alias("connected_hours"))
    cost = F.lit(base_fee) + F.lit(hour_fee) * F.col("connected_hours")
    return known.join(used, ["region", "workspace_id"], "left").withColumn("hourly_cost", cost).withColumn(
        "mode", F.when(F.col("hourly_cost") < monthly_fee, "hourly").when(F.col("hourly_cost").isNotNull(), "monthly"))


def rightsizing_recommendations(accounts, clouds, catalog, instances, samples, start=RANGE_START,
                                end=RANGE_END) -> DataFrame:
    """The smallest type of the same cloud that covers an instance's CPU and memory peaks, with the room left.

    Types without a positive CPU count and memory are ignored. The types of a
    cloud are a catalog list of bounded length, so they travel as one sorted
    array, and no row is made per instance and type.
    """
    types = catalog.where(F.col("kind") == "instance_type").select(
        "account_id", "cloud_href", "href", "name", F.col("attributes")["cpu_count"].try_cast("double").alias("cpus"),
        memory_bytes("memory").alias("memory"), F.coalesce(F.col("attributes")["deleted"] == "true", F.lit(False))
        .alias("deleted")).where((F.col("cpus") > 0) & (F.col("memory") > 0)).distinct()
    own = types.select("account_id", F.col("href").alias("instance_type_href"), F.col("cpus").alias("own_cpus"),
                       F.col("memory").alias("own_memory"))
    offered = types.where(~F.col("deleted")).groupBy("account_id", "cloud_href").agg(
        F.array_sort(F.collect_list(F.struct("cpus", "memory", "href", "name"))).alias("offered"))
    rows = utilization_rows(accounts, clouds, catalog, instances, samples, start, end) \
        .where(F.col("cpu_max").isNotNull() & F.col("memory_max").isNotNull()) \
        .select("account_id", "cloud_href", "href", "instance_type", "instance_type_href", "cpu_max",
                F.col("mem_used_max").alias("peak_memory")) \
        .join(own, ["account_id", "instance_type_href"]).join(offered, ["account_id", "cloud_href"], "left") \
        .withColumn("peak_cpus", F.col("cpu_max") / 100 * F.col("own_cpus"))
    fits = F.filter("offered", lambda t: (t["cpus"] >= F.col("peak_cpus")) & (t["memory"] >= F.col("peak_memory"))
                    & (t["cpus"] <= F.col("own_cpus")) & (t["memory"] <= F.col("own_memory"))
                    & ((t["cpus"] < F.col("own_cpus")) | (t["memory"] < F.col("own_memory"))))
    best = F.get(fits, F.lit(0))
    return rows.withColumn("_best", best).select(
        "account_id", "href", "instance_type", "peak_cpus", "peak_memory",
        F.col("_best.href").alias("recommended_href"), F.col("_best.name").alias("recommended_type"),
        (100 * (1 - F.col("peak_cpus") / F.col("_best.cpus"))).alias("cpu_headroom"),
        (100 * (1 - F.col("peak_memory") / F.col("_best.memory"))).alias("memory_headroom"))
