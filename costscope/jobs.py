"""Named jobs: each reads the export tables of one folder and returns its result.

Every function takes ``(spark, folder)``, where ``folder`` holds one Parquet
dataset per export table, and returns a DataFrame (lazy unless the job must
write state, as the current-state tables and streams do). Parameters are the
report defaults; call the plan functions directly for other values.
"""

from __future__ import annotations

from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.operators import metrics as M
from costscope.operators.enrich import (
    classify_disks as _classify_disks,
    data_disk_counts as _data_disk_counts,
    instance_type_lookup as _instance_type_lookup,
    managed_disk_flags as _managed_disk_flags,
    normalize_memory as _normalize_memory,
    snapshot_parent_volume as _snapshot_parent_volume,
    volume_storage_lookup as _volume_storage_lookup,
)
from costscope.operators.filters import filter_older_than, filter_owned, filter_unattached
from costscope.operators.linked import landed
from costscope.operators.scope import (
    account_cloud_dimension as _account_cloud_dimension,
    cloud_capabilities as _cloud_capabilities,
    scope_accounts as _scope_accounts,
    scope_subscriptions as _scope_subscriptions,
)
from costscope.operators.tags import tag_lists
from costscope.operators.versions import apply_exports, latest_version
from costscope.plans import analytics, azure, cloudwatch, components, compute, costs, quality, savings, storage, usage
from costscope.plans.common import AS_OF, RANGE_END, RANGE_START, SNAPSHOT_CUTOFF
from costscope.session import kept_folder, list_names, run_folder
from costscope.sources.bucketed import read_buckets, write_buckets
from costscope.sources.reports import with_custom_means, write_report
from costscope.sources.responses import metric_points, provider_resources
from costscope.sources.subscriptions import parse_subscriptions as _parse_subscriptions
from costscope.sources.tables import Tables

# Window of the Azure sub-reports: the 14 days before the report date.
AZURE_START = "2024-06-17T00:00:00+00:00"


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def csv_report(build):
    """A job that also writes its report as CSV, below the session's checkpoint folder.

    The report is computed once; the CSV and the result both read what was
    landed. ``job.rows`` computes the rows alone.
    """
    @wraps(build)
    def job(spark: SparkSession, folder: str) -> DataFrame:
        rows = landed(build(spark, folder), build.__name__)
        write_report(rows, f"{run_folder(spark, build.__name__)}/csv", build.__name__)
        return rows

    job.rows = build
    return job


# ---- storage ---------------------------------------------------------------

@csv_report
def unattached_volumes(spark, folder):
    t = _t(spark, folder)
    return storage.unattached_volumes(t.accounts, t.clouds, t.cloud_catalog, t.volumes, t.resource_tags)


@csv_report
def old_snapshots(spark, folder):
    t = _t(spark, folder)
    return storage.old_snapshots(t.accounts, t.clouds, t.volumes, t.snapshots, t.resource_tags)


def orphaned_snapshots(spark, folder):
    t = _t(spark, folder)
    return storage.orphaned_snapshots(t.accounts, t.clouds, t.volumes, t.snapshots, t.resource_tags)


def snapshot_counts(spark, folder):
    t = _t(spark, folder)
    return storage.snapshot_counts(t.accounts, t.clouds, t.snapshots)


def storage_footprint_by_account(spark, folder):
    t = _t(spark, folder)
    return storage.storage_footprint_by_account(t.accounts, t.clouds, t.cloud_catalog, t.volumes,
                                                t.snapshots, t.resource_tags)


def storage_audit(spark, folder, ids: str = " 60412, 1234,60412", org_id: str | None = None):
    """Both storage reports over one account scope, written as two CSV reports.

    Returns one row per written report row: report name, account, href, size.
    """
    t = _t(spark, folder)
    scope = _scope_accounts(t.accounts, ids, org_id)
    vols, snaps = storage.storage_audit(t.accounts, t.clouds, t.cloud_catalog, t.volumes, t.snapshots,
                                        t.resource_tags, scope)
    vols, snaps = landed(vols, "storage_audit"), landed(snaps, "storage_audit")
    out = run_folder(spark, "storage_audit")
    write_report(vols, f"{out}/unattached_volumes", "unattached_volumes")
    write_report(snaps, f"{out}/old_snapshots", "old_snapshots")
    return vols.select(F.lit("unattached_volumes").alias("report"), "account_id", "cloud", "href", "size") \
        .unionByName(snaps.select(F.lit("old_snapshots").alias("report"), "account_id", "cloud", "href", "size"))


def unattached_volume_candidates(spark, folder):
    t = _t(spark, folder)
    return filter_unattached(latest_version(t.volumes)).select(
        "account_id", "cloud_href", "href", "status", "resource_uid", "size")


def snapshots_older_than(spark, folder):
    t = _t(spark, folder)
    return filter_older_than(latest_version(t.snapshots), SNAPSHOT_CUTOFF).select(
        "account_id", "cloud_href", "href", "created_at")


def owned_snapshots(spark, folder):
    t = _t(spark, folder)
    return filter_owned(latest_version(t.snapshots), t.clouds).select(
        "account_id", "cloud_href", "href", "aws_owner_id")


def classify_disks(spark, folder):
    t = _t(spark, folder)
    return _classify_disks(latest_version(t.volumes), t.clouds, t.cloud_catalog)


def volume_storage_lookup(spark, folder):
    t = _t(spark, folder)
    return _volume_storage_lookup(latest_version(t.volumes), t.cloud_catalog).select(
        "account_id", "href", "volume_type_name", "group_found", "group_account_type", "group_resource_group")


def snapshot_parent_volume(spark, folder):
    t = _t(spark, folder)
    return _snapshot_parent_volume(latest_version(t.snapshots), latest_version(t.volumes)).select(
        "account_id", "href", "parent_volume", "parent_exists")


def inherited_volume_tags(spark, folder):
    """Own tags then placement-group tags of current AzureRM volumes whose group exists."""
    from costscope.functions.text import starts_with_ci
    from costscope.operators.enrich import with_cloud_name
    t = _t(spark, folder)
    v = with_cloud_name(_volume_storage_lookup(latest_version(t.volumes), t.cloud_catalog), t.clouds)
    v = v.filter(F.coalesce(starts_with_ci("cloud", "azurerm"), F.lit(False)) & F.col("group_found"))
    lists = tag_lists(t.resource_tags)
    own = lists.select(F.col("account_id").alias("_a1"), F.col("resource_href").alias("_h1"),
                       F.col("tags").alias("_own"))
    grp = lists.select(F.col("account_id").alias("_a2"), F.col("resource_href").alias("_h2"),
                       F.col("tags").alias("_grp"))
    j = v.join(own, (v["account_id"] == own["_a1"]) & (v["href"] == own["_h1"]), "left") \
         .join(grp, (v["account_id"] == grp["_a2"]) & (v["placement_group_href"] == grp["_h2"]), "left")
    empty = F.array().cast("array<string>")
    return j.select("account_id", "href", F.concat(F.coalesce("_own", empty), F.coalesce("_grp", empty)).alias("tags"))


# ---- scope and dimensions --------------------------------------------------

def scope_accounts(spark, folder):
    t = _t(spark, folder)
    return _scope_accounts(t.accounts, " 60412, 1234,60412", None)


def account_cloud_dimension(spark, folder):
    t = _t(spark, folder)
    return _account_cloud_dimension(t.accounts, t.clouds)


def cloud_capabilities(spark, folder):
    t = _t(spark, folder)
    return _cloud_capabilities(t.clouds)


def scope_subscriptions(spark, folder):
    t = _t(spark, folder)
    return _scope_subscriptions(t.subscriptions, t.azure_vms)


def parse_subscriptions(spark, folder):
    """Typed subscriptions; rows whose boolean text is neither true nor false are set aside in a table of their own."""
    typed, rejected = _parse_subscriptions(_t(spark, folder).subscriptions)
    rejected.write.parquet(f"{run_folder(spark, 'parse_subscriptions')}/quarantine")
    return typed


def resource_tag_lists(spark, folder):
    t = _t(spark, folder)
    return tag_lists(t.resource_tags)


# ---- compute ---------------------------------------------------------------

@csv_report
def vm_inventory(spark, folder):
    t = _t(spark, folder)
    return compute.vm_inventory(t.accounts, t.clouds, t.instances, t.resource_tags)


def vm_inventory_with_disks(spark, folder):
    t = _t(spark, folder)
    return compute.vm_inventory(t.accounts, t.clouds, t.instances, t.resource_tags, t.volume_attachments)


@csv_report
def instance_utilization(spark, folder):
    t = _t(spark, folder)
    return compute.instance_utilization(t.accounts, t.clouds, t.cloud_catalog, t.instances, t.metric_samples)


def bucketed_instance_utilization(spark, folder, buckets: int = 64):
    """Instance utilization over samples that are stored by resource and day.

    The samples are dealt out once per folder; every later run, and any report
    on ``sources.bucketed.read_buckets``, aggregates them where they lie.
    """
    t = _t(spark, folder)
    kept = f"{kept_folder(spark, 'bucketed_samples', folder)}/{buckets}-buckets"
    tries = list_names(spark, kept)
    path = next((f"{kept}/{n}" for n in tries if "_SUCCESS" in list_names(spark, f"{kept}/{n}")), None)
    if path is None:  # never written, or not to the end
        path = f"{kept}/try-{len(tries)}"
        write_buckets(t.metric_samples, path, buckets)
    return compute.instance_utilization(t.accounts, t.clouds, t.cloud_catalog, t.instances, read_buckets(spark, path, buckets))


def instance_utilization_legacy_zeros(spark, folder):
    t = _t(spark, folder)
    return compute.instance_utilization(t.accounts, t.clouds, t.cloud_catalog, t.instances, t.metric_samples,
                                        drop_zeros=True)


def idle_instances(spark, folder):
    t = _t(spark, folder)
    return compute.idle_instances(t.accounts, t.clouds, t.cloud_catalog, t.instances, t.metric_samples)


def managed_disk_flags(spark, folder):
    t = _t(spark, folder)
    return _managed_disk_flags(latest_version(t.instances), t.clouds)


def data_disk_counts(spark, folder):
    t = _t(spark, folder)
    return _data_disk_counts(latest_version(t.instances), t.clouds, t.volume_attachments)


def normalize_memory(spark, folder):
    return _normalize_memory(_t(spark, folder).cloud_catalog)


def instance_type_lookup(spark, folder):
    t = _t(spark, folder)
    return _instance_type_lookup(latest_version(t.instances), t.cloud_catalog).select(
        "account_id", "href", "instance_type", "memory_bytes")


def available_series(spark, folder):
    return compute.available_series(_t(spark, folder).instances)


def coverage_days(spark, folder):
    t = _t(spark, folder)
    return compute.coverage_days(t.instances, t.cloud_catalog, t.metric_samples)


def memory_percent(spark, folder):
    t = _t(spark, folder)
    return compute.memory_percent(t.instances, t.cloud_catalog, t.metric_samples)


def cpu_from_idle(spark, folder):
    return M.cpu_from_idle(_t(spark, folder).metric_samples, RANGE_START, RANGE_END)


def monitoring_coverage(spark, folder):
    t = _t(spark, folder)
    return compute.monitoring_coverage(t.instances, t.metric_samples)


def cross_cloud_inventory(spark, folder):
    t = _t(spark, folder)
    return compute.cross_cloud_inventory(t.instances, t.aws_inventory, t.azure_vms)


def untagged_resources(spark, folder):
    t = _t(spark, folder)
    return compute.untagged_resources(t.instances, t.volumes, t.resource_tags)


def resource_dependency_components(spark, folder):
    t = _t(spark, folder)
    return components.resource_dependency_components(t.instances, t.volumes, t.snapshots, t.volume_attachments)


# ---- samples ---------------------------------------------------------------

def samples_in_range(spark, folder):
    from costscope.functions.time import in_range
    s = _t(spark, folder).metric_samples
    return s.filter((F.col("metric") == "CPUUtilization") & in_range("ts", "2024-06-17", RANGE_END))


def valid_points(spark, folder):
    return M.valid_points(_t(spark, folder).metric_samples)


def period_statistics(spark, folder):
    return M.period_statistics(_t(spark, folder).metric_samples, RANGE_START, RANGE_END, 1_209_600)


def minute_rollups(spark, folder):
    s = _t(spark, folder).metric_samples.filter(F.col("source") == "azure_monitor")
    return M.minute_rollups(s)


def earliest_point(spark, folder):
    return M.earliest_point(_t(spark, folder).metric_samples)


def metric_samples_clean(spark, folder):
    """Land clean samples (partitioned by date) and quarantine malformed rows; return the landed table."""
    out = run_folder(spark, "metric_samples_clean")
    quality.land_clean_samples(_t(spark, folder).metric_samples, f"{out}/samples", f"{out}/quarantine")
    from costscope.sources.schemas import SAMPLE_COLUMNS
    return spark.read.parquet(f"{out}/samples").select(*SAMPLE_COLUMNS, "sample_date")


def sample_quality_report(spark, folder):
    return quality.sample_quality_report(_t(spark, folder).metric_samples)


def late_sample_audit(spark, folder):
    return quality.late_sample_audit(_t(spark, folder).metric_samples)


def inventory_state_changes(spark, folder):
    t = _t(spark, folder)
    return quality.inventory_state_changes(t.instances, t.volumes, t.snapshots)


def daily_cpu_usage(spark, folder):
    return analytics.daily_cpu_usage(_t(spark, folder).metric_samples)


def approx_distinct_series(spark, folder):
    return analytics.approx_distinct_series(_t(spark, folder).metric_samples)


def approx_cpu_percentiles(spark, folder):
    return analytics.approx_cpu_percentiles(_t(spark, folder).metric_samples)


def cpu_anomalies(spark, folder):
    return analytics.cpu_anomalies(_t(spark, folder).metric_samples)


def usage_profile_clusters(spark, folder):
    t = _t(spark, folder)
    util = compute.instance_utilization(t.accounts, t.clouds, t.cloud_catalog, t.instances, t.metric_samples)
    return analytics.usage_profile_clusters(util)


def usage_forecast(spark, folder):
    return analytics.usage_forecast(_t(spark, folder).metric_samples)


# ---- Azure -----------------------------------------------------------------

@csv_report
def azure_vm_metrics(spark, folder):
    t = _t(spark, folder)
    typed, _ = _parse_subscriptions(t.subscriptions)
    return azure.azure_vm_metrics(typed, t.azure_vms, t.metric_samples, AS_OF, 14)


def azure_vm_metrics_legacy_means(spark, folder):
    t = _t(spark, folder)
    return azure.azure_vm_metrics(t.subscriptions, t.azure_vms, t.metric_samples, AS_OF, 14, legacy_means=True)


def azure_vm_custom_metrics(spark, folder):
    """Means of the requested counters per VM; the Azure VM report with a column for each of them is written beside it."""
    t = _t(spark, folder)
    name = "azure_vm_custom_metrics"
    means = landed(azure.azure_vm_custom_metrics(t.azure_vms, t.metric_samples, AS_OF, 14), name)
    report = with_custom_means(azure_vm_metrics.rows(spark, folder), means, azure.CUSTOM_METRICS)
    write_report(report, f"{run_folder(spark, name)}/csv", "azure_vm_metrics")
    return means


@csv_report
def extension_coverage(spark, folder):
    return azure.extension_coverage(_t(spark, folder).azure_vms)


def vms_missing_extension(spark, folder):
    return azure.extension_coverage(_t(spark, folder).azure_vms, missing_only=True)


@csv_report
def extension_rollout_plan(spark, folder):
    return azure.extension_rollout_plan(_t(spark, folder).azure_vms, prechecked=True)


def extension_rollout_unchecked(spark, folder):
    return azure.extension_rollout_plan(_t(spark, folder).azure_vms, prechecked=False)


def extension_state(spark, folder):
    from costscope.operators.azure import extension_state as state
    return state(_t(spark, folder).azure_vms).select("resource_id", "expected", "present", "installed")


def azure_extension_rows(spark, folder):
    return azure.extension_rows(_t(spark, folder).azure_vms)


def azure_metric_roles(spark, folder):
    t = _t(spark, folder)
    return azure.metric_roles(t.metric_samples, t.azure_vms)


def metric_status(spark, folder):
    t = _t(spark, folder)
    return azure.metric_status(t.azure_vms, t.metric_samples, AZURE_START, AS_OF)


def rollup_summary(spark, folder):
    return azure.rollup_summary(_t(spark, folder).metric_samples, AZURE_START, AS_OF)


def inferred_memory_percent(spark, folder):
    t = _t(spark, folder)
    return azure.inferred_memory_percent(t.metric_samples, t.azure_vms, AZURE_START, AS_OF)


# ---- CloudWatch --------------------------------------------------------------

@csv_report
def ec2_cpu_utilization(spark, folder):
    t = _t(spark, folder)
    return cloudwatch.ec2_cpu_utilization(t.aws_inventory, t.metric_samples)


def ec2_region_summary(spark, folder):
    t = _t(spark, folder)
    return cloudwatch.ec2_region_summary(t.aws_inventory, t.metric_samples)


@csv_report
def workspace_usage(spark, folder):
    t = _t(spark, folder)
    return cloudwatch.workspace_usage(t.aws_inventory, t.metric_samples)


def workspace_usage_all_regions(spark, folder):
    t = _t(spark, folder)
    return cloudwatch.workspace_usage(t.aws_inventory, t.metric_samples, region=None)


def workspace_usage_full_range(spark, folder):
    t = _t(spark, folder)
    return cloudwatch.workspace_usage(t.aws_inventory, t.metric_samples, period_seconds=None)


def unused_workspaces(spark, folder):
    t = _t(spark, folder)
    return cloudwatch.unused_workspaces(t.aws_inventory, t.metric_samples)


def workspace_sessions(spark, folder):
    return cloudwatch.workspace_sessions(_t(spark, folder).metric_samples)


# ---- savings ---------------------------------------------------------------

def volume_idle_days(spark, folder):
    t = _t(spark, folder)
    return savings.volume_idle_days(t.volumes, t.volume_status_log)


def snapshot_age_profile(spark, folder):
    t = _t(spark, folder)
    return savings.snapshot_age_profile(t.accounts, t.clouds, t.snapshots)


def snapshot_retention_plan(spark, folder):
    t = _t(spark, folder)
    return savings.snapshot_retention_plan(t.accounts, t.clouds, t.snapshots)


def parking_schedule(spark, folder):
    return savings.parking_schedule(_t(spark, folder).metric_samples)


def workspace_running_mode(spark, folder):
    t = _t(spark, folder)
    return savings.workspace_running_mode(t.aws_inventory, t.metric_samples)


def rightsizing_recommendations(spark, folder):
    t = _t(spark, folder)
    return savings.rightsizing_recommendations(t.accounts, t.clouds, t.cloud_catalog, t.instances, t.metric_samples)


def monthly_savings_report(spark, folder):
    """Monthly cost of every saving on offer; the report as CSV and its totals are written beside it."""
    t = _t(spark, folder)
    name = "monthly_savings_report"
    rows = landed(costs.monthly_savings(t.accounts, t.clouds, t.cloud_catalog, t.instances, t.volumes, t.snapshots,
                                        t.resource_tags, t.metric_samples, t.price_list), name)
    out = run_folder(spark, name)
    write_report(rows, f"{out}/csv", name)
    costs.savings_totals(rows).write.parquet(f"{out}/totals")
    return rows


def cost_allocation_by_tag(spark, folder):
    t = _t(spark, folder)
    return costs.cost_allocation(t.clouds, t.cloud_catalog, t.instances, t.volumes, t.snapshots, t.resource_tags,
                                 t.price_list)


# ---- daily usage -------------------------------------------------------------

def cost_statement(spark, folder):
    t = _t(spark, folder)
    return usage.cost_statement(t.daily_usage, t.price_list)


def savings_trend(spark, folder):
    t = _t(spark, folder)
    return usage.savings_trend(t.daily_usage, t.price_list)


def reservation_coverage(spark, folder):
    return usage.reservation_coverage(_t(spark, folder).daily_usage)


def reservation_plan(spark, folder):
    t = _t(spark, folder)
    return usage.reservation_plan(t.daily_usage, t.price_list)


def seasonal_usage_forecast(spark, folder):
    return usage.seasonal_forecast(_t(spark, folder).daily_usage)


# ---- provider responses ----------------------------------------------------

def provider_metric_landing(spark, folder):
    """Points of all metric responses; unreadable responses go to a table of their own."""
    points, rejected = metric_points(_t(spark, folder).api_responses)
    rejected.write.parquet(f"{run_folder(spark, 'provider_metric_landing')}/quarantine")
    return points


def provider_inventory_landing(spark, folder):
    """Current list of what the providers report; unreadable responses go to a table of their own."""
    resources, rejected = provider_resources(_t(spark, folder).api_responses)
    rejected.write.parquet(f"{run_folder(spark, 'provider_inventory_landing')}/quarantine")
    return resources


def inventory_reconciliation(spark, folder):
    t = _t(spark, folder)
    resources, _ = provider_resources(t.api_responses)
    return costs.inventory_reconciliation(t.clouds, t.instances, resources)


# ---- report export ---------------------------------------------------------

def report_csv_export(spark, folder):
    """Write the main reports as CSV folders with their established headers; return rows written per report.

    The counts are read back from the written files, so they check the
    export itself.
    """
    out = run_folder(spark, "report_csv_export")
    jobs = [unattached_volumes, old_snapshots, vm_inventory, instance_utilization, azure_vm_metrics, extension_coverage,
            extension_rollout_plan, ec2_cpu_utilization, workspace_usage]
    paths = []
    for job in jobs:
        name = job.__name__
        paths += [f"{name}{part}" for part in
                  write_report(landed(job.rows(spark, folder), name), f"{out}/{name}", name)]
    parts = [spark.read.option("header", True).csv(f"{out}/{path}").select(
        F.lit(path).alias("report"), F.lit(f"{out}/{path}").alias("path")) for path in paths]
    return reduce(DataFrame.unionByName, parts).groupBy("report", "path").agg(F.count(F.lit(1)).alias("rows"))


# ---- current-state tables ----------------------------------------------------

def _current_table(spark, folder, name: str) -> DataFrame:
    """Merge the landed exports of ``name`` into the table that earlier runs over this folder left."""
    exports = _t(spark, folder).__getattr__(name)
    return apply_exports(spark, f"{kept_folder(spark, 'current_' + name, folder)}/table", exports)


def current_instances(spark, folder):
    return _current_table(spark, folder, "instances")


def current_volumes(spark, folder):
    return _current_table(spark, folder, "volumes")


def current_snapshots(spark, folder):
    return _current_table(spark, folder, "snapshots")
