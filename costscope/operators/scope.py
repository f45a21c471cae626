"""Which accounts, clouds and subscriptions a report covers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions.text import cloud_family, default_if_blank, starts_with_ci


class EmptyScopeError(ValueError):
    """Raised when an account scope resolves to no reachable account."""


def parse_id_list(ids: str) -> list[str]:
    """Split a comma-separated id list, trim pieces, drop empty ones and repeats."""
    seen: dict[str, None] = {}
    for piece in (ids or "").split(","):
        piece = piece.strip()
        if piece:
            seen.setdefault(piece, None)
    return list(seen)


def reachable_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.filter(F.col("reachable"))


def scope_accounts(accounts: DataFrame, ids: str | None = None, org_id: str | None = None,
                   check_empty: bool = True) -> DataFrame:
    """Resolve the accounts to report on.

    ``ids`` is a comma-separated list. With exactly one id and an ``org_id``
    other than '0', every account of that organisation (exact org match) is
    added. Only reachable accounts are kept. With ``ids`` None all reachable
    accounts are in scope. An empty result raises ``EmptyScopeError``.
    """
    reach = reachable_accounts(accounts)
    if ids is None:
        scoped = reach
    else:
        wanted = parse_id_list(ids)
        cond = F.col("account_id").isin(wanted) if wanted else F.lit(False)
        if len(wanted) == 1 and org_id is not None and org_id != "0":
            cond = cond | (F.col("org_id") == F.lit(org_id))
        scoped = reach.filter(cond)
    scoped = scoped.select("account_id", "name")
    if check_empty and scoped.isEmpty():
        raise EmptyScopeError(f"no reachable account in scope ids={ids!r} org_id={org_id!r}")
    return scoped


def cloud_capabilities(clouds: DataFrame) -> DataFrame:
    """Capability flags and the volumes collection href from each cloud's link list."""
    def has(rel: str):
        return F.coalesce(F.exists("links", lambda l: l["rel"] == F.lit(rel)), F.lit(False))

    return clouds.select(
        "account_id", "cloud_href", "display_name",
        cloud_family("display_name").alias("cloud_family"),
        has("volumes").alias("has_volumes"),
        has("volume_snapshots").alias("has_snapshots"),
        has("volume_types").alias("has_volume_types"),
        F.try_element_at(F.filter("links", lambda l: l["rel"] == F.lit("volumes")), F.lit(1))["href"]
        .alias("volumes_href"),
    )


MAJOR_PROVIDER_PREFIXES = ("aws", "azure", "google")


def account_cloud_dimension(accounts: DataFrame, clouds: DataFrame) -> DataFrame:
    """One row per cloud of a reachable account: names and the cloud account id.

    The tenant id is only looked up for accounts that have at least one AWS,
    Azure or Google cloud; other accounts get null. Clouds of unknown or
    unreachable accounts are dropped. Both inputs are small, fixed-size
    dimensions, so the join is planned as a broadcast by size estimate.
    """
    major = None
    for p in MAJOR_PROVIDER_PREFIXES:
        c = starts_with_ci("display_name", p)
        major = c if major is None else major | c
    acct = Window.partitionBy("account_id")
    flagged = clouds.withColumn("_major", F.max(F.coalesce(major, F.lit(False))).over(acct))
    reach = reachable_accounts(accounts).select("account_id", F.col("name").alias("_acct_name"))
    return flagged.join(reach, "account_id", "inner").select(
        "account_id", "cloud_href",
        default_if_blank("_acct_name").alias("account_name"),
        F.col("display_name").alias("cloud"),
        F.when(F.col("_major"), F.col("tenant_uid")).alias("cloud_account_id"),
    )


def capable_clouds(clouds: DataFrame, rels: Sequence[str]) -> DataFrame:
    """(account_id, cloud_href) of clouds whose links hold every rel in ``rels``."""
    def has(rel: str):
        return F.coalesce(F.exists("links", lambda l: l["rel"] == F.lit(rel)), F.lit(False))

    cond = F.lit(True)
    for rel in rels:
        cond = cond & has(rel)
    return clouds.filter(cond).select("account_id", "cloud_href").distinct()


def scope_subscriptions(subscriptions: DataFrame, vms: DataFrame, sub_id: str | None = None,
                        listed: Sequence[str] | None = None) -> DataFrame:
    """Subscriptions to report on, with their VM count.

    An explicit id wins, else the listed ids, else every subscription. Ids
    compare ignoring case.
    """
    subs = subscriptions
    if sub_id is not None:
        subs = subs.filter(F.lower("subscription_id") == F.lit(sub_id.lower()))
    elif listed is not None:
        subs = subs.filter(F.lower("subscription_id").isin([x.lower() for x in listed]))
    counts = (vms.groupBy(F.lower("subscription_id").alias("_sub"))
                 .agg(F.count(F.lit(1)).alias("vm_count")))
    return (subs.join(counts, F.lower(subs["subscription_id"]) == counts["_sub"], "left")
                .select("subscription_id", "name",
                        F.coalesce("vm_count", F.lit(0)).cast("bigint").alias("vm_count")))
