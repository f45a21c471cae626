"""Monthly costs from the price list: savings on offer, and chargeback by cost center."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.functions.text import equals_ci, starts_with_ci
from costscope.functions.time import ts_lit
from costscope.operators.enrich import catalog_of, instance_type_lookup
from costscope.operators.filters import filter_owned
from costscope.operators.versions import latest_version
from costscope.plans.common import AS_OF
from costscope.plans.compute import idle_instance_rows
from costscope.plans.storage import old_snapshot_rows, unattached_volume_rows

HOURS_PER_MONTH = 730


def prices_in_force(prices: DataFrame, as_of=AS_OF) -> DataFrame:
    """One price per cloud, kind and name: the latest that is valid at ``as_of``."""
    return prices.where(F.col("valid_from") <= ts_lit(as_of)).groupBy("cloud_href", "kind", "name").agg(
        F.max_by("price", "valid_from").alias("price"))


def with_monthly_cost(resources: DataFrame, prices: DataFrame, as_of=AS_OF) -> DataFrame:
    """``unit_price`` and ``monthly_cost`` of rows with ``cloud_href, kind, type_name, size``; null without a price.

    Instances are priced by the hour. Volumes are priced by size and type, or
    at their cloud's general rate if the type has no price; snapshots always at
    the general rate.
    """
    known = prices_in_force(prices, as_of)
    own = known.select("cloud_href", "kind", F.col("name").alias("type_name"), F.col("price").alias("_own"))
    general = known.where((F.col("name") == "*") & (F.col("kind") != "instance_type")) \
        .select("cloud_href", "kind", F.col("price").alias("_general"))
    priced = resources.join(own, ["cloud_href", "kind", "type_name"], "left").join(general, ["cloud_href", "kind"], "left")
    amount = F.when(F.col("kind") == "instance_type", F.lit(HOURS_PER_MONTH)).otherwise(F.col("size"))
    return priced.withColumn("unit_price", F.coalesce("_own", "_general")) \
        .withColumn("monthly_cost", F.col("unit_price") * amount).drop("_own", "_general")


def volume_types(volumes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Type name of each current volume."""
    types = catalog_of(catalog, "volume_type").select("account_id", F.col("href").alias("volume_type_link"),
                                                      F.col("name").alias("type_name"))
    return latest_version(volumes).select("account_id", "cloud_href", "href", "size", "volume_type_link") \
        .join(types, ["account_id", "volume_type_link"], "left").drop("volume_type_link")


def monthly_savings(accounts, clouds, catalog, instances, volumes, snapshots, tags, samples, prices, as_of=AS_OF) -> DataFrame:
    """Monthly cost of every idle instance, unattached volume and old snapshot."""
    key = ["account_id", "cloud_href", "href"]
    idle = idle_instance_rows(accounts, clouds, catalog, instances, samples).select(
        F.lit("idle_instance").alias("category"), *key, F.lit("instance_type").alias("kind"),
        F.col("instance_type").alias("type_name"), F.lit(None).cast("long").alias("size"))
    free = unattached_volume_rows(accounts, clouds, catalog, volumes, tags).select(*key) \
        .join(volume_types(volumes, catalog), key).select(
            F.lit("unattached_volume").alias("category"), *key, F.lit("volume_type").alias("kind"), "type_name", "size")
    old = old_snapshot_rows(accounts, clouds, volumes, snapshots, tags).select(
        F.lit("old_snapshot").alias("category"), *key, F.lit("snapshot").alias("kind"), F.lit("*").alias("type_name"), "size")
    return with_monthly_cost(idle.unionByName(free).unionByName(old), prices, as_of).select(
        "category", *key, "unit_price", "monthly_cost")


def savings_totals(savings: DataFrame) -> DataFrame:
    """Number and monthly cost of the savings per account and category."""
    return savings.groupBy("account_id", "category").agg(
        F.count(F.lit(1)).alias("resources"), F.coalesce(F.sum("monthly_cost"), F.lit(0.0)).alias("monthly_cost"))


def cost_allocation(clouds, catalog, instances, volumes, snapshots, tags, prices, key: str = "azure:costcenter",
                    as_of=AS_OF) -> DataFrame:
    """Monthly cost of running instances, volumes and owned snapshots per account and cost center."""
    columns = ["account_id", "cloud_href", "href", "kind", "type_name", "size"]
    running = latest_version(instances).where(F.coalesce(equals_ci("state", "operational"), F.lit(False)))
    rows = instance_type_lookup(running, catalog).select(
        *columns[:3], F.lit("instance_type").alias("kind"), F.col("instance_type").alias("type_name"),
        F.lit(None).cast("long").alias("size"))
    rows = rows.unionByName(volume_types(volumes, catalog).withColumn("kind", F.lit("volume_type")).select(*columns))
    rows = rows.unionByName(filter_owned(latest_version(snapshots), clouds).select(
        *columns[:3], F.lit("snapshot").alias("kind"), F.lit("*").alias("type_name"), "size"))
    centers = tags.where(starts_with_ci(F.trim("name"), f"{key}=")).groupBy(
        "account_id", F.col("resource_href").alias("href")).agg(F.min_by("name", "pos").alias("_tag"))
    center = F.nullif(F.trim(F.expr("substring(_tag, instr(_tag, '=') + 1)")), F.lit(""))
    priced = with_monthly_cost(rows, prices, as_of).join(centers, ["account_id", "href"], "left") \
        .withColumn("cost_center", F.coalesce(center, F.lit("untagged")))

    def cost(kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("monthly_cost"))), F.lit(0.0))

    return priced.groupBy("account_id", "cost_center").agg(
        cost("instance_type").alias("instance_cost"), cost("volume_type").alias("volume_cost"),
        cost("snapshot").alias("snapshot_cost"), F.coalesce(F.sum("monthly_cost"), F.lit(0.0)).alias("total_cost"),
        F.count(F.lit(1)).alias("resources"), F.count_if(F.col("unit_price").isNull()).alias("unpriced"))


def inventory_reconciliation(clouds: DataFrame, instances: DataFrame, provider: DataFrame) -> DataFrame:
    """Machines known to the platform, to AWS and Azure, or to both, and whether each side says they run."""
    own = clouds.where(starts_with_ci("display_name", "aws") | starts_with_ci("display_name", "ec2")
                       | starts_with_ci("display_name", "azurerm")).select("account_id", "cloud_href")
    platform = latest_version(instances).where(F.col("resource_uid").isNotNull()) \
        .join(own, ["account_id", "cloud_href"], "left_semi").select(
            F.lower("resource_uid").alias("machine_id"), F.lit(True).alias("platform"),
            F.coalesce(equals_ci("state", "operational"), F.lit(False)).alias("running"))
    machines = provider.where(F.col("kind").isin("ec2_instances", "azure_vms")).select(
        F.lower("resource_id").alias("machine_id"), F.lit(False).alias("platform"),
        F.coalesce(F.lower("state").isin("running", "vm running"), F.lit(False)).alias("running"))
    here = F.col("platform")
    return platform.unionByName(machines).groupBy("machine_id").agg(
        F.max(here).alias("in_platform"), F.max(~here).alias("in_provider"),
        F.max(F.when(here, F.col("running"))).alias("platform_running"),
        F.max(F.when(~here, F.col("running"))).alias("provider_running"))
