"""Storage reports: unattached volumes, old snapshots and what is built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.functions.text import quoted_list, starts_with_ci
from costscope.operators.enrich import (
    NOT_AVAILABLE_PARENT,
    classify_disks_expr,
    snapshot_parent_volume,
    volume_storage_lookup,
)
from costscope.operators.filters import filter_older_than, filter_unattached, owner_rule
from costscope.operators.scope import account_cloud_dimension, capable_clouds
from costscope.operators.tags import tag_lists, with_tag_text
from costscope.operators.versions import latest_version
from costscope.plans.common import SNAPSHOT_CUTOFF, spread_nulls

VOLUME_REPORT_COLUMNS = [
    "account_id", "account_name", "cloud_account_id", "cloud", "volume_name", "description",
    "resource_uid", "volume_type_href", "iops", "size", "status", "azure_disk_type",
    "azure_storage_type", "azure_storage_account", "azure_resource_group", "created_at",
    "updated_at", "attributes", "href", "tags",
]
SNAPSHOT_REPORT_COLUMNS = [
    "account_id", "account_name", "cloud_account_id", "cloud", "snapshot_name", "description",
    "resource_uid", "size", "started_at", "updated_at", "attributes", "state", "parent_volume",
    "href", "tags",
]


def scoped_dimension(accounts: DataFrame, clouds: DataFrame, rels) -> DataFrame:
    """Account/cloud dimension of reachable accounts, limited to clouds with every link rel."""
    dim = account_cloud_dimension(accounts, clouds)
    return dim.join(capable_clouds(clouds, rels), ["account_id", "cloud_href"], "left_semi")


def unattached_volume_rows(accounts: DataFrame, clouds: DataFrame, catalog: DataFrame,
                           volumes: DataFrame, tags: DataFrame, current: bool = True) -> DataFrame:
    """Unattached-volume report rows plus cloud_href (used by roll-ups)."""
    vols = latest_version(volumes) if current else volumes
    dim = scoped_dimension(accounts, clouds, ["volumes"])
    kept = filter_unattached(vols).join(dim, ["account_id", "cloud_href"], "inner")
    enriched = volume_storage_lookup(kept, catalog).select("*", *classify_disks_expr("cloud"))

    # Own tags by pos, then, for an AzureRM volume with a found placement
    # group, the group's tags by pos; duplicates across the two lists stay.
    lists = tag_lists(tags).select("account_id", "resource_href", "tags")
    own = lists.select(F.col("account_id").alias("_o_acct"), F.col("resource_href").alias("_o_href"),
                       F.col("tags").alias("_own_tags"))
    grp = lists.select(F.col("account_id").alias("_g_acct"), F.col("resource_href").alias("_g_href"),
                       F.col("tags").alias("_grp_tags"))
    arm_group = F.coalesce(starts_with_ci("cloud", "azurerm"), F.lit(False)) & F.col("group_found")
    enriched = enriched.withColumn("_g_key", spread_nulls(F.when(arm_group, F.col("placement_group_href")),
                                                          F.col("href")))
    out = enriched.join(own, (enriched["account_id"] == own["_o_acct"]) & (enriched["href"] == own["_o_href"]),
                        "left")
    out = out.join(grp, (out["account_id"] == grp["_g_acct"]) & (out["_g_key"] == grp["_g_href"]), "left")
    empty = F.array().cast("array<string>")
    out = out.withColumn("tags", quoted_list(F.concat(F.coalesce("_own_tags", empty),
                                                      F.coalesce("_grp_tags", empty))))
    return out.select(*[c if c != "volume_name" else F.col("name").alias("volume_name")
                        for c in VOLUME_REPORT_COLUMNS], "cloud_href")


def unattached_volumes(accounts, clouds, catalog, volumes, tags) -> DataFrame:
    """One row per available, non-image current volume of reachable accounts on volume-capable clouds."""
    return unattached_volume_rows(accounts, clouds, catalog, volumes, tags).select(*VOLUME_REPORT_COLUMNS)


def owned_snapshot_rows(clouds: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Apply the AWS owner rule using each snapshot's cloud name and tenant id."""
    c = clouds.select("account_id", "cloud_href", F.col("display_name").alias("_cn"),
                      F.col("tenant_uid").alias("_tenant")).dropDuplicates(["account_id", "cloud_href"])
    j = snapshots.join(c, ["account_id", "cloud_href"], "left")
    return j.filter(owner_rule(F.col("_cn"), F.col("_tenant"), F.col("aws_owner_id"))).drop("_cn", "_tenant")


def scoped_snapshots(accounts, clouds, snapshots, current: bool = True) -> DataFrame:
    """Current, owned snapshots of reachable accounts on clouds with volumes and snapshots links."""
    snaps = latest_version(snapshots) if current else snapshots
    dim = scoped_dimension(accounts, clouds, ["volumes", "volume_snapshots"])
    return owned_snapshot_rows(clouds, snaps).join(dim, ["account_id", "cloud_href"], "inner")


def old_snapshot_rows(accounts, clouds, volumes, snapshots, tags, cutoff=SNAPSHOT_CUTOFF) -> DataFrame:
    snaps = filter_older_than(scoped_snapshots(accounts, clouds, snapshots), cutoff)
    vols = latest_version(volumes)
    labelled = snapshot_parent_volume(snaps, vols)
    tagged = with_tag_text(labelled, tags)
    return tagged.select(
        "account_id", "account_name", "cloud_account_id", "cloud",
        F.col("name").alias("snapshot_name"), "description", "resource_uid", "size",
        F.col("created_at").alias("started_at"), "updated_at", "attributes", "state",
        "parent_volume", "href", "tags", "cloud_href")


def old_snapshots(accounts, clouds, volumes, snapshots, tags, cutoff=SNAPSHOT_CUTOFF) -> DataFrame:
    """Owned snapshots created before ``cutoff``, labelled with their parent volume if it still exists."""
    return old_snapshot_rows(accounts, clouds, volumes, snapshots, tags, cutoff).select(*SNAPSHOT_REPORT_COLUMNS)


def orphaned_snapshots(accounts, clouds, volumes, snapshots, tags, cutoff=SNAPSHOT_CUTOFF) -> DataFrame:
    """Old owned snapshots whose parent volume no longer exists: the usual deletion candidates."""
    rows = old_snapshot_rows(accounts, clouds, volumes, snapshots, tags, cutoff)
    return rows.filter(F.col("parent_volume") == NOT_AVAILABLE_PARENT).select(
        "account_id", "cloud", "href", "snapshot_name", "size", "started_at", "parent_volume")


def snapshot_counts(accounts, clouds, snapshots, cutoff=SNAPSHOT_CUTOFF) -> DataFrame:
    """Per reachable account: snapshots found on capable clouds, and how many are older than cutoff."""
    from costscope.functions.time import ts_lit
    snaps = scoped_snapshots(accounts, clouds, snapshots)
    counts = snaps.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("snapshots_found"),
        F.count_if(F.col("created_at") < ts_lit(cutoff)).alias("old_snapshots"))
    reach = accounts.filter(F.col("reachable")).select("account_id")
    return reach.join(counts, "account_id", "left").select(
        "account_id",
        F.coalesce("snapshots_found", F.lit(0)).cast("bigint").alias("snapshots_found"),
        F.coalesce("old_snapshots", F.lit(0)).cast("bigint").alias("old_snapshots"))


def storage_footprint_by_account(accounts, clouds, catalog, volumes, snapshots, tags,
                                 cutoff=SNAPSHOT_CUTOFF) -> DataFrame:
    """Per account and cloud: count and GB of unattached volumes and of old snapshots."""
    v = unattached_volume_rows(accounts, clouds, catalog, volumes, tags).groupBy(
        "account_id", "cloud_href", "cloud").agg(
        F.count(F.lit(1)).alias("unattached_count"), F.sum("size").alias("unattached_gb"))
    s = old_snapshot_rows(accounts, clouds, volumes, snapshots, tags, cutoff).groupBy(
        "account_id", "cloud_href", "cloud").agg(
        F.count(F.lit(1)).alias("old_snapshot_count"), F.sum("size").alias("old_snapshot_gb"))
    j = v.join(s, ["account_id", "cloud_href", "cloud"], "full")
    return j.select("account_id", "cloud_href", "cloud",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("unattached_count", "unattached_gb", "old_snapshot_count", "old_snapshot_gb")])


def storage_audit(accounts, clouds, catalog, volumes, snapshots, tags, scoped_accounts: DataFrame,
                  cutoff=SNAPSHOT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Unattached volumes and old snapshots over one account scope, as two outputs."""
    acc = accounts.join(scoped_accounts.select("account_id"), "account_id", "left_semi")
    return (unattached_volumes(acc, clouds, catalog, volumes, tags),
            old_snapshots(acc, clouds, volumes, snapshots, tags, cutoff))
