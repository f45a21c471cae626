"""CSV report writer: established report headers, sentinel texts and quoting.

Each report is written as a folder of CSV parts, one per task, so no single
task or the driver handles the whole report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costscope.plans.azure import EXT_NOT_INSTALLED

NA = "N/A"

# Output header of each report column, in report order: (column, header).
REPORT_HEADERS: dict[str, list[tuple[str, str]]] = {
    "unattached_volumes": [
        ("account_id", "Account_ID"), ("account_name", "Account_Name"), ("cloud_account_id", "Cloud_Account_ID"),
        ("cloud", "Cloud"), ("volume_name", "Volume_Name"), ("description", "Description"),
        ("resource_uid", "Resource_UID"), ("volume_type_href", "Volume_Type_Href"), ("iops", "IOPS"),
        ("size", "Size"), ("status", "Status"), ("azure_disk_type", "Azure_Disk_Type"),
        ("azure_storage_type", "Azure_Storage_Type"), ("azure_storage_account", "Azure_Storage_Account"),
        ("azure_resource_group", "Azure_Resource_Group"), ("created_at", "Created_At"),
        ("updated_at", "Updated_At"), ("attributes", "Cloud_Specific_Attributes"), ("href", "Href"),
        ("tags", "Tags"),
    ],
    "old_snapshots": [
        ("account_id", "Account_ID"), ("account_name", "Account_Name"), ("cloud_account_id", "Cloud_Account_ID"),
        ("cloud", "Cloud"), ("snapshot_name", "Snapshot_Name"), ("description", "Description"),
        ("resource_uid", "Resource_UID"), ("size", "Size"), ("started_at", "Started_At"),
        ("updated_at", "Updated_At"), ("attributes", "Cloud_Specific_Attributes"), ("state", "State"),
        ("parent_volume", "Parent_Volume"), ("href", "Href"), ("tags", "Tags"),
    ],
    "vm_inventory": [
        ("account_id", "Account_ID"), ("account_name", "Account_Name"), ("cloud_account_id", "Cloud_Account_ID"),
        ("cloud", "Cloud"), ("instance_name", "Instance_Name"), ("resource_uid", "Resource_UID"),
        ("private_ips", "Private_IPs"), ("public_ips", "Public_IPs"), ("arm_managed_disks", "ARM_Managed_Disks"),
        ("number_of_attached_disks", "Number_of_Attached_Disks"), ("state", "State"),
        ("os_platform", "OS_Platform"), ("resource_group", "Resource_Group"),
        ("availability_set", "Availability_Set"), ("href", "Href"), ("tags", "Tags"),
    ],
    "instance_utilization": [
        ("account_id", "Account_ID"), ("account_name", "Account_Name"), ("cloud_account_id", "Cloud_Account_ID"),
        ("cloud", "Cloud"), ("instance_name", "Instance_Name"), ("resource_uid", "Resource_UID"),
        ("instance_type", "Instance_Type"), ("cpu_max", "CPU_Max(%)"), ("cpu_avg", "CPU_Avg(%)"),
        ("memory_max", "Memory_Max(%)"), ("memory_avg", "Memory_Avg(%)"),
        ("metric_days", "Metric_Timespan(Days)"),
    ],
    "azure_vm_metrics": [
        ("subscription_name", "SubscriptionName"), ("subscription_id", "SubscriptionId"), ("vm_name", "VMname"),
        ("resource_id", "ResourceId"), ("region", "Region"), ("timespan", "Timespan"),
        ("avg_cpu", "Avg-CPU%"), ("max_cpu", "Max-CPU%"), ("avg_mem_used_pct", "Avg-MemUsed%(Calculated)"),
        ("avg_mem_used_gb", "Avg-MemUsed(GB)"), ("max_mem_used_gb", "Max-MemUsed(GB)"),
    ],
    "extension_coverage": [
        ("name", "Name"), ("resource_group", "ResourceGroupName"), ("subscription_id", "SubscriptionId"),
        ("extension_installed", "ExtensionInstalled"),
    ],
    "extension_rollout_plan": [
        ("vm_name", "VmName"), ("resource_group", "ResourceGroupName"), ("subscription_id", "SubscriptionId"),
    ],
    "monthly_savings_report": [
        ("category", "Category"), ("account_id", "Account_ID"), ("cloud_href", "Cloud_Href"), ("href", "Href"),
        ("unit_price", "Unit_Price"), ("monthly_cost", "Monthly_Cost"),
    ],
    "ec2_cpu_utilization": [
        ("instance_id", "instance_id"), ("cpu_avg", "cpu_avg"), ("cpu_max", "cpu_max"), ("region", "region"),
    ],
    "workspace_usage": [
        ("region", "Region"), ("workspace_id", "WorkspaceId"), ("average", "Average"), ("sum", "Sum"),
        ("maximum", "Maximum"), ("minimum", "Minimum"),
    ],
}
# Reports written without quotes (the shell reports printed plain lines).
UNQUOTED = {"ec2_cpu_utilization", "workspace_usage"}
# Reports that write nothing at all when they have no rows.
SKIP_WHEN_EMPTY = {"unattached_volumes", "old_snapshots", "vm_inventory", "instance_utilization"}
ROLLOUT_LISTS = ("install_then_reboot", "powered_off")
# Percent columns shown with two decimals, 'N/A' when unknown.
PERCENT_COLUMNS = {"cpu_max", "cpu_avg", "memory_max", "memory_avg"}
AZURE_METRIC_COLUMNS = {"avg_cpu", "max_cpu", "avg_mem_used_pct", "avg_mem_used_gb", "max_mem_used_gb"}


def render(df: DataFrame, report: str) -> DataFrame:
    """Report columns as text under their established headers, sentinels filled in."""
    cols: list[Column] = []
    dtypes = dict(df.dtypes)
    for name, header in REPORT_HEADERS[report]:
        c = F.col(name)
        dtype = dtypes[name]
        if dtype.startswith("map"):
            c = F.to_json(c)
        elif dtype == "timestamp":
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ssXXX")
        if report == "instance_utilization" and name in PERCENT_COLUMNS:
            c = F.coalesce(F.format_string("%.2f", c), F.lit(NA))
        elif report == "azure_vm_metrics" and name in AZURE_METRIC_COLUMNS:
            # Each cell stands for itself: a VM may have memory data and no CPU data.
            c = F.when(F.col("status") == EXT_NOT_INSTALLED, F.col("status")) \
                 .otherwise(F.coalesce(c.cast("string"), F.lit(NA)))
        elif dtype == "boolean" and report == "extension_coverage":
            c = F.when(c, F.lit("True")).otherwise(F.lit("False"))
        cols.append(c.cast("string").alias(header))
    if report == "azure_vm_metrics":
        cols += [F.when(F.col("status") == EXT_NOT_INSTALLED, F.col("status"))
                 .otherwise(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(NA))).alias(c)
                 for c in df.columns if c.startswith("Avg-")]
    return df.select(*cols)


def with_custom_means(df: DataFrame, means: DataFrame, names: Sequence[str]) -> DataFrame:
    """The Azure VM report with one ``Avg-<counter>`` column per requested counter, for ``write_report``."""
    wide = means.groupBy("resource_id").pivot("metric", list(names)).agg(F.first("average"))
    return df.join(wide.select("resource_id", *[F.col(f"`{n}`").alias(f"Avg-{n}") for n in names]), "resource_id", "left")


def _write_csv(df: DataFrame, path: str, report: str) -> None:
    (render(df, report).write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", report not in UNQUOTED)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path))


def write_report(df: DataFrame, path: str, report: str) -> list[str]:
    """Write ``df`` as the CSV report ``report`` under ``path``; returns the folders written, relative to ``path``.

    Quoted reports quote every cell and double inner quotes; leading and
    trailing white space of cells is kept. The rollout plan becomes two lists,
    install-then-reboot and powered-off VMs. Some reports write nothing when
    they have no rows.
    """
    if report in SKIP_WHEN_EMPTY and df.isEmpty():
        return []
    if report == "extension_rollout_plan":
        for action in ROLLOUT_LISTS:
            _write_csv(df.filter(F.col("action") == action), f"{path}/{action}", report)
        return [f"/{action}" for action in ROLLOUT_LISTS]
    if report == "ec2_cpu_utilization":
        # All periods of an instance go to one part, in time order.
        df = df.repartition("region", "instance_id").sortWithinPartitions("region", "instance_id", "period_start")
    _write_csv(df, path, report)
    return [""]
