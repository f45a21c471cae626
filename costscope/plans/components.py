"""Connected components of resources linked by attachments and snapshot parents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.operators.linked import connected_components
from costscope.operators.versions import latest_version


def resource_graph(instances: DataFrame, volumes: DataFrame, snapshots: DataFrame,
                   attachments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, links) of current resources, all keyed within an account."""
    # Every resource has a current version, so its key alone makes it a node.
    nodes = instances.select("account_id", "href").unionByName(volumes.select("account_id", "href")) \
        .unionByName(snapshots.select("account_id", "href")).distinct()
    inst = instances.select("account_id", "href")
    vols = latest_version(volumes).select("account_id", "cloud_href", "href")
    snaps = latest_version(snapshots).select("account_id", "cloud_href", "href", "parent_volume_href")
    att = attachments.select("account_id", F.col("instance_href").alias("src"), F.col("volume_href").alias("dst"))
    att = att.join(inst.withColumnRenamed("href", "src"), ["account_id", "src"], "left_semi") \
             .join(vols.select("account_id", F.col("href").alias("dst")), ["account_id", "dst"], "left_semi")
    v = vols.select("account_id", "cloud_href", F.col("href").alias("dst"), F.lower("href").alias("_lh"))
    par = snaps.join(v, (snaps["account_id"] == v["account_id"]) & (snaps["cloud_href"] == v["cloud_href"])
                     & (F.lower(snaps["parent_volume_href"]) == v["_lh"]), "inner") \
               .select(snaps["account_id"], snaps["href"].alias("src"), v["dst"])
    return nodes, att.unionByName(par)


def resource_dependency_components(instances, volumes, snapshots, attachments) -> DataFrame:
    """Every current resource with the smallest href it is linked to, and how many resources are.

    Links are followed over any distance; a resource without links stands alone.
    """
    nodes, links = resource_graph(instances, volumes, snapshots, attachments)
    ends = links.select(F.struct("account_id", F.col("src").alias("href")).alias("a"),
                        F.struct("account_id", F.col("dst").alias("href")).alias("b"))
    found = connected_components(ends).select("node.account_id", "node.href",
                                              F.col("component.href").alias("component_id"))
    labels = nodes.join(found, ["account_id", "href"], "left") \
        .withColumn("component_id", F.coalesce("component_id", "href"))
    sizes = labels.groupBy("account_id", "component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, ["account_id", "component_id"]).select(
        "account_id", "href", "component_id", "component_size")
