"""Row filters of the storage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.functions.text import contains_ci, equals_ci, starts_with_ci
from costscope.functions.time import ts_lit

# Fragments that mark a disk as an image rather than a data volume (case ignored).
IMAGE_UID_FRAGMENTS = ("system@microsoft.compute/images/", "@images")


def filter_unattached(volumes: DataFrame) -> DataFrame:
    """Available, non-image volumes. A null resource_uid passes; a null status fails."""
    not_image = F.lit(True)
    for frag in IMAGE_UID_FRAGMENTS:
        not_image = not_image & ~F.coalesce(contains_ci("resource_uid", frag), F.lit(False))
    return volumes.filter(F.coalesce(equals_ci("status", "available"), F.lit(False)) & not_image)


def filter_older_than(snapshots: DataFrame, cutoff) -> DataFrame:
    """Strictly ``created_at < cutoff``; undated rows are dropped."""
    return snapshots.filter(F.col("created_at") < ts_lit(cutoff))


def owner_rule(display_name, tenant_uid, aws_owner_id):
    """True when a snapshot is the account's own.

    On clouds whose name starts with 'AWS' and that have a tenant id, only
    snapshots owned by that tenant count; elsewhere every snapshot does.
    """
    aws_with_tenant = F.coalesce(starts_with_ci(display_name, "aws"), F.lit(False)) & tenant_uid.isNotNull()
    return ~aws_with_tenant | F.coalesce(aws_owner_id == tenant_uid, F.lit(False))


def filter_owned(snapshots: DataFrame, clouds: DataFrame) -> DataFrame:
    """Drop shared or public AWS snapshots owned by another AWS account.

    Snapshots whose cloud row is missing are kept.
    """
    c = clouds.select("account_id", "cloud_href", F.col("display_name").alias("_cloud_name"),
                      F.col("tenant_uid").alias("_tenant")).dropDuplicates(["account_id", "cloud_href"])
    joined = snapshots.join(c, ["account_id", "cloud_href"], "left")
    return (joined.filter(owner_rule(F.col("_cloud_name"), F.col("_tenant"), F.col("aws_owner_id")))
                  .drop("_cloud_name", "_tenant"))
