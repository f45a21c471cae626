"""Savings reports on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from costscope.plans import savings
from costscope.sources.schemas import SCHEMAS

GIB = 2 ** 30


def at(month, day, hour=0, minute=0, year=2024):
    return dt.datetime(year, month, day, hour, minute, tzinfo=dt.timezone.utc)


def table(spark, name, rows):
    """Rows given by the columns that matter; all others are null."""
    fields = SCHEMAS[name].names
    return spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], SCHEMAS[name])


def idle(rid, ts, value, metric="cpu-0:cpu-idle"):
    return dict(resource_id=rid, source="agent", metric=metric, ts=ts, value=float(value), account_id="1", received_at=ts)


@pytest.fixture
def scope(spark):
    accounts = table(spark, "accounts", [dict(account_id="1", name="One", account_url="u", reachable=True)])
    links = [("volumes", "/v"), ("volume_snapshots", "/s")]
    clouds = table(spark, "clouds", [dict(account_id="1", cloud_href="c", display_name="Google", links=links, tenant_uid="t")])
    return accounts, clouds


def test_hours_to_switch_off(spark):
    monday = [(0, 95), (1, 91), (2, 90), (3, 99), (23, 99)]  # hour 2 is busy by exactly 10 %
    rows = [idle("i", at(6, 3, h), v) for h, v in monday] + [idle("i", at(6, 10, 3, 20), 100), idle("i", at(6, 10, 1), 50)]
    rows += [idle("i", at(6, 4, 0), 99), idle("i", at(7, 1), 99)]  # Tuesday; after the range
    got = sorted(tuple(r)[2:] for r in savings.parking_schedule(table(spark, "metric_samples", rows)).collect())
    assert got == [(1, 0, 1, 5.0), (1, 3, 4, 1.0), (1, 23, 24, 1.0), (2, 0, 1, 1.0)]


def test_billing_mode_of_workspaces(spark):
    def used(ws, hours, region="eu", value=1.0):
        return [dict(resource_id=ws, source="cloudwatch", metric="UserConnected", ts=at(6, 2 + h // 24, h % 24, m), value=value,
                     region=region, received_at=at(6, 30)) for h in range(hours) for m in (0, 30)]

    inventory = table(spark, "aws_inventory", [dict(region="eu", kind="workspace", resource_id=w) for w in ("a", "b", "c", "d", "a")])
    rows = used("a", 79) + used("b", 80) + used("c", 5, value=0.0) + used("d", 3, region="us")
    got = {r.workspace_id: tuple(r)[2:] for r in savings.workspace_running_mode(inventory, table(spark, "metric_samples", rows)).collect()}
    assert got == {"a": (79, 29.75, "hourly"), "b": (80, 30.0, "monthly"), "c": (0, 10.0, "hourly"), "d": (None, None, None)}


def test_smaller_types(spark, scope):
    def kind(href, cpus, memory, **more):
        return dict(account_id="1", cloud_href="c", href=href, kind="instance_type", name=href.upper(), memory=memory,
                    attributes={"cpu_count": cpus, **more})

    catalog = table(spark, "cloud_catalog", [
        kind("/big", "8", "32 GB"), kind("/mid", "4", "16 GB"), kind("/lean", "4", "8 GB"), kind("/gone", "4", "8 GB", deleted="true"),
        kind("/small", "2", "8 GB"), kind("/odd", "none", "8 GB")])
    series = ["cpu-0:cpu-idle", "memory:memory-used"]
    instances = table(spark, "instances", [
        dict(account_id="1", cloud_href="c", href=h, instance_type_href=t, monitoring_metrics=series, updated_at=at(7, 1), exported_at=at(7, 1))
        for h, t in (("/half", "/big"), ("/full", "/small"), ("/unknown", "/odd"))])
    rows = []
    for h in ("/half", "/full", "/unknown"):  # half busy at most, and 6 GiB in use
        rows += [idle(h, at(6, 3), 50), idle(h, at(6, 4), 90), idle(h, at(6, 3), 6 * GIB, series[1])]
    got = {r.href: tuple(r)[3:] for r in savings.rightsizing_recommendations(
        *scope, catalog, instances, table(spark, "metric_samples", rows)).collect()}
    # Half of 8 CPUs needs 4; of the types with 4, the one with the least memory that holds 6 GiB.
    assert got == {"/half": (4.0, 6.0 * GIB, "/lean", "/LEAN", 0.0, 25.0), "/full": (1.0, 6.0 * GIB, None, None, None, None)}


def snapshots(spark, rows):
    return table(spark, "snapshots", [
        dict(account_id="1", cloud_href="c", href=href, size=size, state=state, parent_volume_href=parent, created_at=made,
             updated_at=at(7, 1), exported_at=at(7, 1)) for href, size, state, parent, made in rows])


def test_age_bands_begin_on_whole_days(spark, scope):
    day = dt.timedelta(days=1)
    ages = {"a": 90 * day - dt.timedelta(seconds=1), "b": 90 * day, "c": 365 * day, "d": 1095 * day, "e": -day}
    rows = [(f"/{k}", 2 ** i, "completed", None, at(7, 1) - age) for i, (k, age) in enumerate(ages.items())] + [("/f", 32, None, None, None)]
    got = {r.age_band: (r.snapshots, r.gigabytes) for r in savings.snapshot_age_profile(*scope, snapshots(spark, rows)).collect()}
    assert got == {"under 90 days": (2, 1 + 16), "90-365 days": (1, 2), "1-3 years": (1, 4), "older": (1, 8), "unknown": (1, 32)}


def test_the_newest_usable_snapshots_stay(spark, scope):
    rows = [("/1", 1, "completed", "/V", at(1, 1)), ("/2", 1, "Available", "/v", at(2, 1)), ("/3", 1, "completed", "/v", at(2, 1)),
            ("/4", 1, "pending", "/v", at(3, 1)), ("/5", 1, "completed", "/v", at(1, 1)), ("/6", 1, "completed", None, at(1, 1)),
            ("/7", 1, "completed", "/w", at(1, 1)), ("/8", 1, "completed", "/v", None)]
    got = {(r.href, r.position) for r in savings.snapshot_retention_plan(*scope, snapshots(spark, rows)).collect()}
    assert got == {("/5", 3), ("/1", 4)}
