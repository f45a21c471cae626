"""Lookups that enrich inventory rows: types, storage, parents, disks, flags."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.functions.memory import memory_bytes
from costscope.functions.text import (
    NOT_AVAILABLE,
    UNKNOWN,
    default_if_blank,
    equals_ci,
    starts_with_ci,
)

NOT_AVAILABLE_PARENT = "Not Available"


def catalog_of(catalog: DataFrame, kind: str) -> DataFrame:
    """Catalog rows of one kind, one per (account_id, href); copies collapse."""
    return catalog.filter(F.col("kind") == kind).dropDuplicates(["account_id", "href"])


def normalize_memory(catalog: DataFrame) -> DataFrame:
    return (catalog.filter(F.col("kind") == "instance_type")
                   .select("account_id", "href", "memory", memory_bytes("memory").alias("memory_bytes")))


def instance_type_lookup(instances: DataFrame, catalog: DataFrame) -> DataFrame:
    """Instance type name ('Unknown' if missing or blank) and parsed memory, deleted types included."""
    types = catalog_of(catalog, "instance_type").select(
        "account_id", F.col("href").alias("_type_href"), F.col("name").alias("_type_name"),
        memory_bytes("memory").alias("memory_bytes"))
    joined = instances.join(
        types, (instances["account_id"] == types["account_id"])
        & (instances["instance_type_href"] == types["_type_href"]), "left").drop(types["account_id"])
    return joined.withColumn("instance_type", default_if_blank("_type_name", UNKNOWN)) \
                 .drop("_type_href", "_type_name")


def volume_storage_lookup(volumes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Volume type name and placement-group attributes of each volume."""
    vtypes = catalog_of(catalog, "volume_type").select(
        F.col("account_id").alias("_vt_acct"), F.col("href").alias("_vt_href"),
        F.col("name").alias("volume_type_name"))
    groups = catalog_of(catalog, "placement_group").select(
        F.col("account_id").alias("_pg_acct"), F.col("href").alias("_pg_href"),
        F.col("attributes")["account_type"].alias("group_account_type"),
        F.col("attributes")["Resource Group"].alias("group_resource_group"))
    out = volumes.join(vtypes, (volumes["account_id"] == vtypes["_vt_acct"])
                       & (volumes["volume_type_link"] == vtypes["_vt_href"]), "left")
    out = out.join(groups, (out["account_id"] == groups["_pg_acct"])
                   & (out["placement_group_href"] == groups["_pg_href"]), "left")
    return (out.withColumn("group_found", F.col("_pg_href").isNotNull())
               .drop("_vt_acct", "_vt_href", "_pg_acct", "_pg_href"))


def classify_disks_expr(cloud: str = "cloud") -> list:
    """The four Azure disk columns; expects volume_storage_lookup columns and a cloud name.

    First match wins, by case-insensitive prefix of the cloud name:
    AzureRM with a found placement group, AzureRM with a dangling group,
    AzureRM with a managed volume type, AzureRM otherwise, classic Azure,
    anything else.
    """
    arm = F.coalesce(starts_with_ci(cloud, "azurerm"), F.lit(False))
    classic = F.coalesce(starts_with_ci(cloud, "azure"), F.lit(False))
    has_pg = F.col("placement_group_href").isNotNull()
    has_vt = F.col("volume_type_link").isNotNull()
    found = F.col("group_found")
    pg_name = F.col("placement_group_name")

    def pick(found_v, dangling_v, managed_v, arm_other_v, classic_v, other_v):
        return (F.when(arm & has_pg & found, found_v)
                 .when(arm & has_pg, dangling_v)
                 .when(arm & has_vt, managed_v)
                 .when(arm, arm_other_v)
                 .when(classic, classic_v)
                 .otherwise(other_v))

    lit = F.lit
    return [
        pick(lit("Unmanaged"), lit("Unmanaged"), lit("Managed"), lit(UNKNOWN), lit("Unmanaged"),
             lit(NOT_AVAILABLE)).alias("azure_disk_type"),
        pick(F.col("group_account_type"), lit("ERROR"), F.col("volume_type_name"), lit(UNKNOWN),
             lit("Classic"), lit(NOT_AVAILABLE)).alias("azure_storage_type"),
        pick(pg_name, pg_name, lit(NOT_AVAILABLE), lit(UNKNOWN), default_if_blank(pg_name, UNKNOWN),
             lit(NOT_AVAILABLE)).alias("azure_storage_account"),
        pick(F.col("group_resource_group"), lit(UNKNOWN), lit(UNKNOWN), lit(UNKNOWN),
             lit(NOT_AVAILABLE), lit(NOT_AVAILABLE)).alias("azure_resource_group"),
    ]


def with_cloud_name(df: DataFrame, clouds: DataFrame, out: str = "cloud") -> DataFrame:
    names = clouds.select("account_id", "cloud_href", F.col("display_name").alias(out)) \
                  .dropDuplicates(["account_id", "cloud_href"])
    return df.join(names, ["account_id", "cloud_href"], "left")


def classify_disks(volumes: DataFrame, clouds: DataFrame, catalog: DataFrame) -> DataFrame:
    enriched = with_cloud_name(volume_storage_lookup(volumes, catalog), clouds)
    return enriched.select("account_id", "href", *classify_disks_expr("cloud"))


def snapshot_parent_volume(snapshots: DataFrame, volumes: DataFrame) -> DataFrame:
    """Label each snapshot with its parent if that volume exists in the same account and cloud.

    The href match ignores case. Volume keys are deduplicated before the
    join so a snapshot never fans out.
    """
    vkeys = volumes.select(F.col("account_id").alias("_v_acct"), F.col("cloud_href").alias("_v_cloud"),
                           F.lower("href").alias("_v_href")).distinct()
    # Snapshots without a parent get distinct never-matching keys so they do
    # not all hash to one partition of the outer join.
    parent_key = F.coalesce(F.lower(snapshots["parent_volume_href"]),
                            F.concat(F.lit("\u0000"), snapshots["href"]))
    joined = snapshots.join(
        vkeys, (snapshots["account_id"] == vkeys["_v_acct"]) & (snapshots["cloud_href"] == vkeys["_v_cloud"])
        & (parent_key == vkeys["_v_href"]), "left")
    exists = F.col("_v_href").isNotNull()
    return (joined.withColumn("parent_volume", F.when(exists, F.col("parent_volume_href"))
                              .otherwise(F.lit(NOT_AVAILABLE_PARENT)))
                  .withColumn("parent_exists", exists)
                  .drop("_v_acct", "_v_cloud", "_v_href"))


def managed_disk_flag(cloud: str = "cloud") -> F.Column:
    """'True'/'False' on AzureRM clouds by root_volume_type_uid, 'N/A' elsewhere."""
    root = F.col("attributes")["root_volume_type_uid"]
    arm = F.coalesce(starts_with_ci(cloud, "azurerm"), F.lit(False))
    return F.when(arm, F.when(F.coalesce(F.length(root) > 0, F.lit(False)), F.lit("True"))
                  .otherwise(F.lit("False"))).otherwise(F.lit(NOT_AVAILABLE))


def managed_disk_flags(instances: DataFrame, clouds: DataFrame) -> DataFrame:
    return with_cloud_name(instances, clouds).select(
        "account_id", "href", managed_disk_flag("cloud").alias("arm_managed_disks"))


# Boot device of each cloud family, excluded when counting data disks; the prefix
# of the cloud name (case ignored) selects the device name (case ignored).
BOOT_DEVICES = [("azurerm", "osDisk"), ("google", "persistent-disk-0"), ("aws", "/dev/sda1"),
                ("ec2", "/dev/sda1")]


def with_data_disks(instances: DataFrame, clouds: DataFrame, attachments: DataFrame) -> DataFrame:
    """``instances`` with ``data_disks``: attached disks other than the cloud's boot device; 0 without attachments.

    Attachments are first counted per instance, all of them and those of each
    boot device name, so one row per instance is joined, and once.
    """
    devices = {device.lower() for _, device in BOOT_DEVICES}
    device = F.lower("device_id")
    counts = attachments.select("account_id", "href", "instance_href", "device_id").distinct().groupBy(
        F.col("account_id").alias("_d_acct"), F.col("instance_href").alias("_d_href")).agg(
        F.count(F.lit(1)).alias("_all"), F.create_map(*[x for d in sorted(devices) for x in (
            F.lit(d), F.count_if(device == d))]).alias("_boots"))
    boot = reduce(lambda found, rule: found.when(starts_with_ci("_cloud", rule[0]), F.lit(rule[1].lower())),
                  BOOT_DEVICES, F.when(F.lit(False), F.lit("")))
    names = clouds.select("account_id", "cloud_href", F.col("display_name").alias("_cloud")) \
        .dropDuplicates(["account_id", "cloud_href"]).select("account_id", "cloud_href", boot.alias("_boot"))
    joined = instances.join(names, ["account_id", "cloud_href"], "left")
    joined = joined.join(counts, (joined["account_id"] == counts["_d_acct"]) & (joined["href"] == counts["_d_href"]), "left")
    booted = F.coalesce(F.try_element_at("_boots", F.col("_boot")), F.lit(0))
    return joined.withColumn("data_disks", F.coalesce(F.col("_all") - booted, F.lit(0))) \
        .drop("_boot", "_d_acct", "_d_href", "_all", "_boots")


def data_disk_counts(instances: DataFrame, clouds: DataFrame, attachments: DataFrame) -> DataFrame:
    """``account_id, href, data_disks`` of each instance."""
    return with_data_disks(instances, clouds, attachments).select("account_id", "href", "data_disks")

