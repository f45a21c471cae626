"""Compute reports: VM inventory, instance utilization and monitoring coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.functions.text import NOT_AVAILABLE, equals_ci, join_spaces, list_contains_ci
from costscope.operators.enrich import instance_type_lookup, managed_disk_flag, with_data_disks
from costscope.operators.metrics import CPU_IDLE, MEMORY_USED, POINTS_PER_DAY, agent_series_stats
from costscope.operators.scope import account_cloud_dimension
from costscope.operators.tags import with_tag_text
from costscope.operators.versions import latest_version
from costscope.plans.common import RANGE_END, RANGE_START, in_accounts

VM_INVENTORY_COLUMNS = [
    "account_id", "account_name", "cloud_account_id", "cloud", "instance_name", "resource_uid",
    "private_ips", "public_ips", "arm_managed_disks", "number_of_attached_disks", "state",
    "os_platform", "resource_group", "availability_set", "href", "tags",
]
UTILIZATION_COLUMNS = [
    "account_id", "account_name", "cloud_account_id", "cloud", "href", "instance_name",
    "resource_uid", "instance_type", "cpu_max", "cpu_avg", "memory_max", "memory_avg", "metric_days",
]


def reachable_instances(accounts: DataFrame, clouds: DataFrame, instances: DataFrame) -> DataFrame:
    """Current instances of reachable accounts with account and cloud names (any cloud)."""
    dim = account_cloud_dimension(accounts, clouds)
    current = latest_version(instances)
    reach = accounts.filter(F.col("reachable"))
    inst = in_accounts(current, reach)
    return inst.join(dim, ["account_id", "cloud_href"], "left").join(
        reach.select("account_id", F.col("name").alias("_an")), "account_id", "left") \
        .withColumn("account_name", F.coalesce("account_name", F.coalesce(F.nullif("_an", F.lit("")),
                                                                          F.lit("Unknown")))) \
        .drop("_an")


def vm_inventory(accounts, clouds, instances, tags, attachments: DataFrame | None = None) -> DataFrame:
    """Every current instance of reachable accounts, any state, with IPs, disk flag and tags.

    With ``attachments`` the data-disk count is added; without it the column
    reads 'N/A' and no attachment join is planned.
    """
    inst = reachable_instances(accounts, clouds, instances)
    if attachments is not None:
        inst = with_data_disks(inst, clouds, attachments).withColumn(
            "number_of_attached_disks", F.col("data_disks").cast("string")).drop("data_disks")
    else:
        inst = inst.withColumn("number_of_attached_disks", F.lit(NOT_AVAILABLE))
    inst = with_tag_text(inst, tags)
    return inst.select(
        "account_id", "account_name", "cloud_account_id", "cloud", F.col("name").alias("instance_name"),
        "resource_uid", join_spaces("private_ips").alias("private_ips"),
        join_spaces("public_ips").alias("public_ips"), managed_disk_flag("cloud").alias("arm_managed_disks"),
        "number_of_attached_disks", "state", "os_platform",
        F.col("attributes")["resource_group"].alias("resource_group"),
        F.col("attributes")["availability_set"].alias("availability_set"), "href", "tags")


def with_series_stats(inst: DataFrame, samples: DataFrame, start, end, drop_zeros: bool = False) -> DataFrame:
    """Join per-resource CPU/memory sample statistics (aggregated first) onto instances."""
    stats = agent_series_stats(samples, start, end, drop_zeros).withColumnRenamed("resource_id", "href")
    return inst.join(stats, ["account_id", "href"], "left")


def utilization_rows(accounts, clouds, catalog, instances, samples, start=RANGE_START, end=RANGE_END,
                     drop_zeros: bool = False) -> DataFrame:
    inst = instance_type_lookup(reachable_instances(accounts, clouds, instances), catalog)
    j = with_series_stats(inst, samples, start, end, drop_zeros)
    has_cpu = list_contains_ci("monitoring_metrics", CPU_IDLE)
    has_mem = list_contains_ci("monitoring_metrics", MEMORY_USED)
    cpu_pts = F.when(has_cpu, F.coalesce("cpu_points", F.lit(0))).otherwise(F.lit(0))
    mem_ok = has_mem & F.col("memory_bytes").isNotNull()
    mem_pts = F.when(mem_ok, F.coalesce("mem_points", F.lit(0))).otherwise(F.lit(0))
    cap = F.col("memory_bytes")
    return j.select(
        "*",
        F.when(has_cpu, F.lit(100.0) - F.col("idle_min")).alias("cpu_max"),
        F.when(has_cpu, F.lit(100.0) - F.col("idle_avg")).alias("cpu_avg"),
        F.when(mem_ok, F.try_divide(F.col("mem_used_max"), cap) * 100.0).alias("memory_max"),
        F.when(mem_ok, F.try_divide(F.col("mem_used_avg"), cap) * 100.0).alias("memory_avg"),
        (F.greatest(cpu_pts, mem_pts) / F.lit(POINTS_PER_DAY)).alias("metric_days"),
        F.col("name").alias("instance_name"),
    )


def instance_utilization(accounts, clouds, catalog, instances, samples, start=RANGE_START, end=RANGE_END,
                         drop_zeros: bool = False) -> DataFrame:
    """Per current instance: CPU and memory max/mean percent and days of data over [start, end).

    CPU comes from the idle series, memory from used bytes over the instance
    type's capacity, each only if the instance lists the series. Samples are
    aggregated per resource in one pass before the join with inventory.
    """
    return utilization_rows(accounts, clouds, catalog, instances, samples, start, end,
                            drop_zeros).select(*UTILIZATION_COLUMNS)


def idle_instance_rows(accounts, clouds, catalog, instances, samples, threshold: float = 10.0,
                       start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Utilization rows of operational instances whose peak CPU stays below ``threshold`` percent."""
    rows = utilization_rows(accounts, clouds, catalog, instances, samples, start, end)
    return rows.filter(F.coalesce(equals_ci("state", "operational"), F.lit(False))
                       & F.col("cpu_max").isNotNull() & (F.col("cpu_max") < F.lit(float(threshold))))


def idle_instances(accounts, clouds, catalog, instances, samples, threshold: float = 10.0,
                   start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Operational instances whose peak CPU stays below ``threshold`` percent."""
    return idle_instance_rows(accounts, clouds, catalog, instances, samples, threshold, start, end).select(
        "account_id", "href", "instance_name", "instance_type", "cpu_max", "cpu_avg", "memory_max", "metric_days")


def available_series(instances: DataFrame) -> DataFrame:
    cur = latest_version(instances)
    return cur.select("account_id", "href", list_contains_ci("monitoring_metrics", CPU_IDLE).alias("has_cpu"),
                      list_contains_ci("monitoring_metrics", MEMORY_USED).alias("has_memory"))


def coverage_days(instances, catalog, samples, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Days of data per current instance: max(CPU points, memory points) / 4320."""
    inst = instance_type_lookup(latest_version(instances), catalog)
    j = with_series_stats(inst, samples, start, end)
    has_cpu = list_contains_ci("monitoring_metrics", CPU_IDLE)
    mem_ok = list_contains_ci("monitoring_metrics", MEMORY_USED) & F.col("memory_bytes").isNotNull()
    cpu_pts = F.when(has_cpu, F.coalesce("cpu_points", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    mem_pts = F.when(mem_ok, F.coalesce("mem_points", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return j.select("account_id", "href", cpu_pts.alias("cpu_points"), mem_pts.alias("mem_points"),
                    (F.greatest(cpu_pts, mem_pts) / F.lit(POINTS_PER_DAY)).alias("metric_days"))


def memory_percent(instances, catalog, samples, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Peak and mean used memory as percent of capacity, per current instance with memory data."""
    inst = instance_type_lookup(latest_version(instances), catalog)
    j = with_series_stats(inst, samples, start, end).filter(F.col("mem_points") > 0)
    cap = F.when(F.col("memory_bytes") != 0, F.col("memory_bytes"))
    return j.select("account_id", "href",
                    (F.col("mem_used_max") / cap * 100.0).alias("memory_max"),
                    (F.col("mem_used_avg") / cap * 100.0).alias("memory_avg"),
                    F.col("mem_points").alias("points"))


def monitoring_coverage(instances, samples, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Per account and cloud: operational instances, those listing CPU/memory series, those reporting."""
    cur = latest_version(instances).filter(F.coalesce(equals_ci("state", "operational"), F.lit(False)))
    j = with_series_stats(cur, samples, start, end)
    reporting = (F.coalesce("cpu_points", F.lit(0)) + F.coalesce("mem_points", F.lit(0))) > 0
    return j.groupBy("account_id", "cloud_href").agg(
        F.count(F.lit(1)).alias("operational"),
        F.count_if(list_contains_ci("monitoring_metrics", CPU_IDLE)).alias("cpu_listed"),
        F.count_if(list_contains_ci("monitoring_metrics", MEMORY_USED)).alias("memory_listed"),
        F.count_if(reporting).alias("reporting"))


def cross_cloud_inventory(instances, aws_inventory, azure_vms) -> DataFrame:
    """All compute resources of the platform, AWS exports and Azure listings in one table."""
    plat = latest_version(instances).select(
        F.lit("platform").alias("origin"), F.col("account_id").alias("scope"),
        F.col("href").alias("resource_key"), "state")
    aws = aws_inventory.filter(F.col("kind").isin("instance", "workspace")) \
        .dropDuplicates(["region", "resource_id", "kind"]).select(
        F.concat(F.lit("aws_"), F.col("kind")).alias("origin"), F.col("region").alias("scope"),
        F.col("resource_id").alias("resource_key"), "state")
    az = azure_vms.select(F.lit("azure").alias("origin"), F.col("subscription_id").alias("scope"),
                          F.col("resource_id").alias("resource_key"), F.col("power_status").alias("state"))
    return plat.unionByName(aws).unionByName(az)


def untagged_resources(instances, volumes, tags, key: str = "azure:costcenter") -> DataFrame:
    """Current instances and volumes with no tag named ``key=...`` (trimmed, case ignored)."""
    prefix = (key + "=").lower()
    per_res = tags.groupBy("account_id", F.col("resource_href").alias("href")).agg(
        F.count_distinct("pos").alias("tag_count"),
        F.max(F.lower(F.trim("name")).startswith(prefix)).alias("_has_key"))
    res = latest_version(instances).select(F.lit("instance").alias("resource_kind"), "account_id", "href") \
        .unionByName(latest_version(volumes).select(F.lit("volume").alias("resource_kind"), "account_id", "href"))
    j = res.join(per_res, ["account_id", "href"], "left")
    return j.filter(~F.coalesce("_has_key", F.lit(False))).select(
        "resource_kind", "account_id", "href", F.coalesce("tag_count", F.lit(0)).cast("bigint").alias("tag_count"))
