"""Azure reports: guest metrics per VM, extension coverage and the rollout plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.functions.text import equals_ci
from costscope.operators.azure import DEFAULT_COUNTERS, ROLES, extension_state, role_counter, role_of, vm_keys
from costscope.operators.metrics import minute_rollups
from costscope.plans.common import AS_OF, minus_days

GIB = 1024.0 ** 3
EXT_NOT_INSTALLED = "Ext Not Installed"
CUSTOM_METRICS = ("\\LogicalDisk(_Total)\\% Free Space", "\\Network\\BytesTransmitted")
DEFAULT_COUNTER_NAMES = sorted({c for counters in DEFAULT_COUNTERS.values() for c in counters.values()})


def extension_coverage(vms: DataFrame, missing_only: bool = False) -> DataFrame:
    """Whether each VM has a working diagnostics extension for its OS."""
    st = extension_state(vms)
    if missing_only:
        st = st.filter(~F.col("installed"))
    return st.select("resource_id", "name", "resource_group", "subscription_id",
                     F.col("installed").alias("extension_installed"))


def extension_rollout_plan(vms: DataFrame, prechecked: bool = True) -> DataFrame:
    """Read-only plan: VMs to install then reboot (running) and powered-off VMs.

    Prechecked, VMs with a working extension are left out. Unchecked, every
    non-running VM is listed as powered off, as the legacy scripts did.
    """
    st = extension_state(vms)
    running = F.coalesce(equals_ci("power_status", "VM running"), F.lit(False))
    if prechecked:
        st = st.filter(~F.col("installed"))
    else:
        st = st.filter(~running | ~F.col("installed"))
    return st.select("resource_id", F.col("name").alias("vm_name"), "resource_group", "subscription_id",
                     F.when(running, F.lit("install_then_reboot")).otherwise(F.lit("powered_off")).alias("action"))


def extension_rows(vms: DataFrame) -> DataFrame:
    """One row per element of each VM's extension list, with its 0-based position."""
    return vms.select("resource_id", "os_type", F.posexplode("extensions").alias("pos", "e")).select(
        "resource_id", F.col("pos").cast("int").alias("pos"), "os_type", F.col("e")["name"].alias("name"),
        F.col("e")["provisioning_state"].alias("provisioning_state"),
        F.length(F.col("e")["public_settings"]).cast("int").alias("settings_length"))


def guest_minutes(samples: DataFrame, vms: DataFrame, start, end, metrics: Sequence[str]) -> DataFrame:
    """Minute roll-ups of the given counters, matched to VMs by case-insensitive id."""
    s = samples.filter((F.col("source") == "azure_monitor") & F.col("metric").isin(list(metrics)))
    m = minute_rollups(s, start, end)
    keys = vm_keys(vms)
    return m.join(keys, m["resource_id"] == keys["_vm_rid"], "inner").drop("_vm_rid")


def role_minutes(samples: DataFrame, vms: DataFrame, start, end) -> DataFrame:
    g = guest_minutes(samples, vms, start, end, DEFAULT_COUNTER_NAMES)
    return g.withColumn("role", role_of("os_type", "metric")).filter(F.col("role").isNotNull())


def role_summary(samples: DataFrame, vms: DataFrame, start, end) -> DataFrame:
    """Per VM: mean of minute averages, sum of minute averages, max of maxima and the
    earliest minute's maximum for each role, in one aggregate."""
    rm = role_minutes(samples, vms, start, end)
    aggs = []
    for role in ROLES:
        is_r = F.col("role") == role
        aggs += [
            F.avg(F.when(is_r, F.col("average"))).alias(f"{role}_mean"),
            F.sum(F.when(is_r, F.col("average"))).alias(f"{role}_sum"),
            F.max(F.when(is_r, F.col("maximum"))).alias(f"{role}_max"),
            F.min_by(F.when(is_r, F.col("maximum")), F.when(is_r, F.col("minute"))).alias(f"{role}_first"),
            F.count(F.when(is_r, F.lit(1))).alias(f"{role}_minutes"),
        ]
    return rm.groupBy("vm_resource_id").agg(*aggs)


def total_memory_gb(first_used, first_available) -> F.Column:
    return F.bround((first_used + first_available) / F.lit(GIB), 1)


def rollup_summary(samples: DataFrame, start, end) -> DataFrame:
    """Per Azure series: plain mean of minute averages, max of minute maxima, minutes with data."""
    m = minute_rollups(samples.filter(F.col("source") == "azure_monitor"), start, end)
    return m.groupBy("resource_id", "metric").agg(
        F.avg("average").alias("mean_of_averages"), F.max("maximum").alias("max_of_maxima"),
        F.count(F.lit(1)).alias("minutes"))


def inferred_memory_percent(samples: DataFrame, vms: DataFrame, start, end) -> DataFrame:
    """Total memory from the first used and available readings; mean used memory as percent of it."""
    s = role_summary(samples, vms, start, end).filter(
        (F.col("mem_used_minutes") > 0) & (F.col("mem_available_minutes") > 0))
    total = total_memory_gb(F.col("mem_used_first"), F.col("mem_available_first"))
    mean_used = F.col("mem_used_mean") / F.lit(GIB)
    return s.select(F.col("vm_resource_id").alias("resource_id"), total.alias("total_gb"),
                    mean_used.alias("mean_used_gb"),
                    F.when(total != 0, mean_used / total * 100.0).alias("mem_pct"))


def azure_vm_metrics(subscriptions: DataFrame, vms: DataFrame, samples: DataFrame, as_of=AS_OF,
                     days: int = 14, legacy_means: bool = False) -> DataFrame:
    """Per VM: CPU %, used memory GB and inferred memory % over [as_of - days, as_of).

    ``legacy_means`` divides the sum of minute averages by every minute of
    the window, counting empty minutes as zero, as the legacy scripts did.
    """
    start = minus_days(as_of, days)
    end = minus_days(as_of, 0)
    minutes_in_window = days * 1440
    summ = role_summary(samples, vms, start, end)
    st = extension_state(vms)
    j = st.join(summ, st["resource_id"] == summ["vm_resource_id"], "left")

    def mean(role):
        if legacy_means:
            return F.when(F.col(f"{role}_minutes") > 0, F.col(f"{role}_sum") / F.lit(float(minutes_in_window)))
        return F.col(f"{role}_mean")

    ok = F.col("installed")
    total = total_memory_gb(F.col("mem_used_first"), F.col("mem_available_first"))
    avg_used_gb = mean("mem_used") / F.lit(GIB)
    pct = F.when((total != 0) & F.col("mem_available_first").isNotNull(), avg_used_gb / total * 100.0)
    subs = subscriptions.select(F.col("subscription_id").alias("_sid"), F.col("name").alias("subscription_name")) \
        .dropDuplicates(["_sid"])
    j = j.join(subs, F.lower(j["subscription_id"]) == F.lower(subs["_sid"]), "left")
    timespan = f"{start.month}/{start.day}/{start.year} - {end.month}/{end.day}/{end.year}"
    status = F.when(~ok, F.lit(EXT_NOT_INSTALLED)) \
              .when(F.coalesce(F.col("cpu_minutes"), F.lit(0)) == 0, F.lit("N/A")).otherwise(F.lit("OK"))
    return j.select(
        "subscription_name", "subscription_id", F.col("name").alias("vm_name"), "resource_id",
        F.col("location").alias("region"), F.lit(timespan).alias("timespan"),
        F.when(ok, mean("cpu")).alias("avg_cpu"), F.when(ok, F.col("cpu_max")).alias("max_cpu"),
        F.when(ok, pct).alias("avg_mem_used_pct"), F.when(ok, avg_used_gb).alias("avg_mem_used_gb"),
        F.when(ok, F.col("mem_used_max") / F.lit(GIB)).alias("max_mem_used_gb"),
        status.alias("status"))


def azure_vm_custom_metrics(vms: DataFrame, samples: DataFrame, as_of=AS_OF, days: int = 14,
                            names: Sequence[str] = CUSTOM_METRICS) -> DataFrame:
    """Per VM and requested counter: mean of one-minute averages, or status 'N/A' without data."""
    start = minus_days(as_of, days)
    end = minus_days(as_of, 0)
    g = guest_minutes(samples, vms, start, end, names).groupBy("vm_resource_id", "metric").agg(
        F.avg("average").alias("average"))
    wanted = vms.select("resource_id", F.explode(F.array(*[F.lit(n) for n in names])).alias("metric"))
    j = wanted.join(g, (wanted["resource_id"] == g["vm_resource_id"]) & (wanted["metric"] == g["metric"]), "left")
    return j.select("resource_id", wanted["metric"], "average",
                    F.when(F.col("average").isNull(), F.lit("N/A")).otherwise(F.lit("OK")).alias("status"))


def metric_roles(samples: DataFrame, vms: DataFrame) -> DataFrame:
    """Each azure_monitor sample with a default-counter role, tagged with the VM id."""
    from costscope.operators.azure import metric_roles as tag_roles
    return tag_roles(samples, vms).select(F.col("vm_resource_id").alias("resource_id"), "role", "ts", "value")


def metric_status(vms: DataFrame, samples: DataFrame, start, end) -> DataFrame:
    """Per VM and role: 'Ext Not Installed', 'N/A' (no series in window) or 'OK'."""
    from costscope.functions.time import in_range
    present = samples.filter((F.col("source") == "azure_monitor") & F.col("value").isNotNull()
                             & F.col("metric").isin(DEFAULT_COUNTER_NAMES) & in_range("ts", start, end)) \
        .select(F.lower("resource_id").alias("_rid"), F.col("metric").alias("_metric")).distinct()
    st = extension_state(vms).select("resource_id", "os_type", "installed",
                                     F.explode(F.array(*[F.lit(r) for r in ROLES])).alias("role"))
    st = st.withColumn("_counter", role_counter("os_type", F.col("role")))
    j = st.join(present, (F.lower(st["resource_id"]) == present["_rid"]) & (st["_counter"] == present["_metric"]),
                "left")
    status = F.when(~F.col("installed"), F.lit(EXT_NOT_INSTALLED)) \
              .when(F.col("_rid").isNull(), F.lit("N/A")).otherwise(F.lit("OK"))
    return j.select("resource_id", "role", status.alias("status"))
