"""Azure VM operators: diagnostics extension state and guest-counter roles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.functions.text import equals_ci

# Diagnostics extension expected per operating system.
EXPECTED_EXTENSION = {"windows": "IaaSDiagnostics", "linux": "LinuxDiagnostic"}
# An extension works when provisioned and its public settings exceed this length.
MIN_SETTINGS_LENGTH = 300

# Default guest counters read per operating system and role.
DEFAULT_COUNTERS = {
    "windows": {
        "cpu": "\\Processor Information(_Total)\\% Processor Time",
        "mem_available": "\\Memory\\Available Bytes",
        "mem_used": "\\Memory\\Committed Bytes",
    },
    "linux": {
        "cpu": "\\Processor\\PercentProcessorTime",
        "mem_available": "\\Memory\\AvailableMemory",
        "mem_used": "\\Memory\\UsedMemory",
    },
}
ROLES = ("cpu", "mem_available", "mem_used")


def expected_extension(os_type: str = "os_type") -> F.Column:
    expr = None
    for os_name, ext in EXPECTED_EXTENSION.items():
        cond = equals_ci(os_type, os_name)
        expr = F.when(cond, F.lit(ext)) if expr is None else expr.when(cond, F.lit(ext))
    return expr


def extension_state(vms: DataFrame) -> DataFrame:
    """Expected extension, whether present, whether installed and working.

    Evaluated with array functions on each VM's extension list, without
    exploding it.
    """
    exp = expected_extension()
    named = lambda e: F.lower(e["name"]) == F.lower(exp)
    works = lambda e: named(e) & F.coalesce(equals_ci(e["provisioning_state"], "succeeded"), F.lit(False)) \
        & F.coalesce(F.length(e["public_settings"]) > MIN_SETTINGS_LENGTH, F.lit(False))
    return vms.withColumn("expected", exp) \
              .withColumn("present", F.coalesce(F.exists("extensions", named), F.lit(False))) \
              .withColumn("installed", F.coalesce(F.exists("extensions", works), F.lit(False)))


def role_counter(os_type: str = "os_type", role: F.Column | None = None) -> F.Column:
    """Counter name for (os_type, role); null for an unknown OS or role."""
    expr = None
    for os_name, counters in DEFAULT_COUNTERS.items():
        for r, counter in counters.items():
            cond = equals_ci(os_type, os_name) & (role == F.lit(r))
            expr = F.when(cond, F.lit(counter)) if expr is None else expr.when(cond, F.lit(counter))
    return expr


def role_of(os_type: str, metric: str) -> F.Column:
    """Role of a metric for an OS; null when it is not a default counter."""
    expr = None
    for os_name, counters in DEFAULT_COUNTERS.items():
        for r, counter in counters.items():
            cond = equals_ci(os_type, os_name) & (F.col(metric) == F.lit(counter))
            expr = F.when(cond, F.lit(r)) if expr is None else expr.when(cond, F.lit(r))
    return expr


def vm_keys(vms: DataFrame) -> DataFrame:
    """VM id (lower-cased, for case-insensitive matching) and OS type."""
    return vms.select(F.lower("resource_id").alias("_vm_rid"), F.col("resource_id").alias("vm_resource_id"),
                      "os_type")


def metric_roles(samples: DataFrame, vms: DataFrame) -> DataFrame:
    """Tag each azure_monitor sample with its role by the VM's OS; other counters drop out.

    Samples join VMs on the lower-cased id. The VM list is one row per VM
    and is planned as a broadcast by its size estimate; otherwise AQE's skew
    handling splits a hot VM's partition.
    """
    s = samples.filter(F.col("source") == "azure_monitor").select("resource_id", "metric", "ts", "value").distinct()
    keys = vm_keys(vms)
    joined = s.join(keys, F.lower(s["resource_id"]) == keys["_vm_rid"], "inner")
    return joined.withColumn("role", role_of("os_type", "metric")).filter(F.col("role").isNotNull())
