"""CSV files of the reports, and hand-worked cases of forecasts, profiles, disks, owners and subscriptions."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from costscope import jobs
from costscope.operators.enrich import classify_disks
from costscope.operators.filters import filter_owned
from costscope.plans import analytics, azure, quality, savings
from costscope.plans.azure import CUSTOM_METRICS
from costscope.session import checkpoint_root
from costscope.sources.reports import with_custom_means, write_report
from costscope.sources.schemas import SCHEMAS

DAY = dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)


def cells(folder):
    rows = []
    for path in sorted(glob.glob(f"{folder}/part-*.csv")):
        with open(path, newline="") as f:
            rows.append(list(csv.reader(f)))
    return rows


def table(spark, name, rows):
    """Rows of a landed table, given as dictionaries; missing columns are null."""
    names = SCHEMAS[name].names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[name])


def agent(rid, metric, day, value):
    ts = DAY + dt.timedelta(days=day)
    return {"resource_id": rid, "source": "agent", "metric": metric, "ts": ts, "value": value, "account_id": "1",
            "namespace": "monitoring", "received_at": ts}


@pytest.mark.parametrize("name, header", [("extension_coverage", "Name"), ("workspace_usage", "Region")])
def test_reports_write_what_they_return(spark, sf_small, name, header):
    rows = getattr(jobs, name)(spark, sf_small).count()
    newest = max(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/{name}/run-*/csv"), key=lambda p: p)
    written = cells(newest)
    assert all(part[0][0] == header for part in written)
    assert rows in {sum(len(part) - 1 for part in cells(p)) for p in
                    glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/{name}/run-*/csv")}


def test_periods_of_an_instance_lie_together_in_order(spark):
    rows = [(f"i-{i}", 1.0, 2.0, "r", DAY + dt.timedelta(days=d)) for d in (4, 1, 3, 2) for i in range(40)]
    df = spark.createDataFrame(rows, "instance_id string, cpu_avg double, cpu_max double, region string, "
                                     "period_start timestamp").repartition(8)
    df = df.withColumn("cpu_avg", F.dayofmonth("period_start").cast("double"))
    folder = tempfile.mkdtemp() + "/csv"
    write_report(df, folder, "ec2_cpu_utilization")
    seen = {}
    for part in cells(folder):
        own = {}
        for r in part[1:]:
            own.setdefault(r[0], []).append(float(r[1]))
        assert not own.keys() & seen.keys()
        seen |= own
    assert len(seen) == 40 and all(v == sorted(v) and len(v) == 4 for v in seen.values())


def test_azure_cells_stand_for_themselves(spark):
    columns = "subscription_name vm_name subscription_id resource_id region timespan".split()
    df = spark.createDataFrame(
        [("s", "a", "1", "x", "r", "t", None, None, None, 2.5, 3.0, "N/A"),
         ("s", "b", "1", "y", "r", "t", None, None, None, None, None, "Ext Not Installed")],
        ", ".join(f"{c} string" for c in columns) + ", avg_cpu double, max_cpu double, avg_mem_used_pct double, "
                                                    "avg_mem_used_gb double, max_mem_used_gb double, status string")
    means = spark.createDataFrame([("x", "\\Disk(x)\\% Free", 7.0)], "resource_id string, metric string, average double")
    folder = tempfile.mkdtemp() + "/csv"
    write_report(with_custom_means(df, means, ["\\Disk(x)\\% Free"]).coalesce(1), folder, "azure_vm_metrics")
    head, *rows = cells(folder)[0]
    assert head[6] == "Avg-CPU%" and head[-1] == "Avg-\\Disk(x)\\% Free"
    assert sorted(r[6:] for r in rows) == [["Ext Not Installed"] * 6, ["N/A", "N/A", "N/A", "2.5", "3.0", "7.0"]]


def test_forecasts_exist_only_for_series_that_do(spark):
    rows = [agent("cpu only", "cpu-0:cpu-idle", d, 90.0 - d) for d in range(4)] + \
        [agent("memory only", "memory:memory-used", d, 5.0) for d in range(9)]
    got = analytics.usage_forecast(table(spark, "metric_samples", rows)).collect()
    days = {r.resource_id: sorted(x.day for x in got if x.resource_id == r.resource_id) for r in got}
    assert days["cpu only"] == days["memory only"] == [dt.date(2024, 7, d) for d in range(1, 15)]
    assert all((r.mem_used_forecast is None) == (r.resource_id == "cpu only") for r in got)
    assert all((r.cpu_busy_forecast is None) == (r.resource_id == "memory only") for r in got)
    assert next(r for r in got if r.resource_id == "cpu only" and r.day == dt.date(2024, 7, 1)).cpu_busy_forecast \
        == pytest.approx(10 + 28)


def test_profiles_keep_unknown_memory_unknown(spark):
    rows = [("1", f"a{i}", float(i % 2 * 80), 90.0, 50.0 if i < 6 else None) for i in range(12)] + [("1", "x", None, None, 9.0)]
    df = spark.createDataFrame(rows, "account_id string, href string, cpu_avg double, cpu_max double, memory_avg double")
    got = {r.href: r for r in analytics.usage_profile_clusters(df).collect()}
    assert len(got) == 12
    assert all((r.profile == "cpu") == (r.memory_avg is None) for r in got.values())
    assert len({r.cluster for r in got.values() if r.profile == "cpu"}) == 2


def test_owners_of_snapshots(spark):
    clouds = table(spark, "clouds", [{"account_id": "1", "cloud_href": "a", "display_name": "AWS East", "tenant_uid": "me"},
                                     {"account_id": "1", "cloud_href": "g", "display_name": "Google", "tenant_uid": "p"}])
    snaps = table(spark, "snapshots", [
        {"account_id": "1", "cloud_href": "a", "href": "own", "aws_owner_id": "me"},
        {"account_id": "1", "cloud_href": "a", "href": "shared", "aws_owner_id": "other"},
        {"account_id": "1", "cloud_href": "a", "href": "unknown"}, {"account_id": "1", "cloud_href": "g", "href": "other cloud"}])
    assert {r.href for r in filter_owned(snaps, clouds).collect()} == {"own", "other cloud"}


def test_disks_outside_azure_have_no_azure_class(spark):
    clouds = table(spark, "clouds", [{"account_id": "1", "cloud_href": "a", "display_name": "AWS East"}])
    volumes = table(spark, "volumes", [{"account_id": "1", "cloud_href": "a", "href": "v", "size": 1}])
    row = classify_disks(volumes, clouds, table(spark, "cloud_catalog", [])).first()
    assert {row[c] for c in row.asDict() if c.startswith("azure_")} == {"N/A"}


def test_malformed_samples_are_quarantined(spark):
    base = tempfile.mkdtemp()
    good, bad = agent("r", "m", 0, 1.0), agent(None, "m", 0, 1.0)
    quality.land_clean_samples(table(spark, "metric_samples", [good, good, bad]), f"{base}/clean", f"{base}/bad")
    assert spark.read.parquet(f"{base}/clean").count() == 1 and spark.read.parquet(f"{base}/bad").count() == 1


def test_idle_volume_with_a_break(spark):
    def at(week):
        return DAY + dt.timedelta(weeks=week)

    volumes = table(spark, "volumes", [{"account_id": "1", "cloud_href": "c", "href": h, "status": "Available", "size": 5,
                                        "exported_at": at(3)} for h in ("broken", "always")])
    log = table(spark, "volume_status_log", [
        {"account_id": "1", "href": "broken", "status": s, "exported_at": at(w)} for w, s in enumerate(["available", None, "AVAILABLE"])]
        + [{"account_id": "1", "href": "always", "status": "available", "exported_at": at(0)}])
    got = {r.href: (r.idle_since.date(), r.idle_days, r.change_seen) for r in savings.volume_idle_days(volumes, log).collect()}
    assert got == {"broken": (at(2).date(), 14, True), "always": (at(0).date(), 28, False)}


def test_storage_audit_and_export_count_their_files(spark, sf_small):
    audit = {r.report: r["count"] for r in jobs.storage_audit(spark, sf_small).groupBy("report").count().collect()}
    assert audit.keys() == {"unattached_volumes", "old_snapshots"}
    written = {r.report: r.rows for r in jobs.report_csv_export(spark, sf_small).collect()}
    assert written["vm_inventory"] == jobs.vm_inventory.rows(spark, sf_small).count()
    assert written["azure_vm_metrics"] == azure.extension_coverage(jobs._t(spark, sf_small).azure_vms).count()


def test_azure_report_has_a_column_per_requested_counter(spark, sf_small):
    folders = f"{checkpoint_root(spark)}/azure_vm_custom_metrics/run-*/csv"
    before = set(glob.glob(folders))
    means = jobs.azure_vm_custom_metrics(spark, sf_small).collect()
    written = spark.read.option("header", True).csv(list(set(glob.glob(folders)) - before))
    names = sorted({r.metric for r in means})
    assert written.columns[-len(names):] == [f"Avg-{n}" for n in CUSTOM_METRICS] and names == sorted(CUSTOM_METRICS)
    cells = {(r["ResourceId"], n): r[f"Avg-{n}"] for r in written.collect() for n in names}
    installed = {r.resource_id for r in jobs.extension_state(spark, sf_small).where("installed").collect()}
    for r in means:
        expected = "Ext Not Installed" if r.resource_id not in installed else "N/A" if r.average is None else str(r.average)
        assert cells[r.resource_id, r.metric] == expected
