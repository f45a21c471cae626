"""CSV export round trip, current-state tables, and plan shape checks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from costscope import jobs
from costscope.operators.versions import apply_exports, read_version, write_version
from costscope.sources.reports import REPORT_HEADERS, write_report
from costscope.sources.schemas import SCHEMAS


def test_csv_round_trip_keeps_quotes_and_padding(spark, sf_small):
    df = jobs.vm_inventory(spark, sf_small)
    out = tempfile.mkdtemp(prefix="csv-") + "/vm_inventory"
    assert write_report(df, out, "vm_inventory")
    back = spark.read.option("header", True).option("quote", '"').option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .option("multiLine", True).csv(out)
    assert back.columns == [h for _, h in REPORT_HEADERS["vm_inventory"]]
    a = sorted((r.href, r.tags, r.instance_name or "") for r in df.collect())
    b = sorted((r.Href, r.Tags, r.Instance_Name or "") for r in back.collect())
    assert a == b


def test_empty_report_writes_nothing(spark, sf_small):
    df = jobs.vm_inventory(spark, sf_small).filter(F.lit(False))
    out = tempfile.mkdtemp(prefix="csv-") + "/none"
    assert not write_report(df, out, "vm_inventory")


def test_current_table_is_order_free_and_idempotent(spark, sf_small):
    exports = spark.read.schema(SCHEMAS["instances"]).parquet(f"{sf_small}/instances.parquet")
    instants = sorted(r[0] for r in exports.select("exported_at").distinct().collect())
    base = tempfile.mkdtemp(prefix="current-")
    tables = []
    for order, name in ((instants, "fwd"), (list(reversed(instants)) + instants[-1:], "rev")):
        for i in order:
            res = apply_exports(spark, f"{base}/{name}", exports.filter(F.col("exported_at") == F.lit(i)))
        tables.append(sorted(map(tuple, res.select("account_id", "href", "state", "exported_at").collect()), key=str))
    at_once = apply_exports(spark, f"{base}/once", exports).select("account_id", "href", "state", "exported_at")
    assert tables[0] == tables[1] == sorted(map(tuple, at_once.collect()), key=str)
    assert res.count() == exports.select("account_id", "href").distinct().count()


def test_table_survives_a_write_that_stops_halfway(spark):
    base = tempfile.mkdtemp(prefix="versions-")
    first = spark.createDataFrame([(1, "a")], "id int, name string")
    write_version(first, base)
    os.makedirs(f"{base}/version-000000002")  # a version without its mark of completion
    assert read_version(spark, base, first.schema).collect() == first.collect()
    second = read_version(spark, base, first.schema).unionByName(spark.createDataFrame([(2, "b")], first.schema))
    write_version(second, base)
    assert sorted(r.id for r in read_version(spark, base, first.schema).collect()) == [1, 2]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_never_cross_join(spark, sf_small):
    for name in ("instance_utilization", "unattached_volumes", "old_snapshots", "azure_vm_metrics",
                 "ec2_cpu_utilization", "workspace_usage", "vm_inventory_with_disks", "sample_quality_report"):
        plan = _plan(getattr(jobs, name)(spark, sf_small))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


@pytest.mark.parametrize("name, table", [("old_snapshots", "snapshots"), ("vm_inventory", "instances"),
                                         ("vm_inventory_with_disks", "instances")])
def test_an_inventory_is_scanned_once(spark, sf_small, name, table):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    job = getattr(jobs, name)
    plan = _plan(getattr(job, "rows", job)(spark, sf_small))
    assert len([x for x in plan.splitlines() if "FileScan" in x and f"/{table}.parquet" in x]) == 1


def test_sample_filters_reach_the_scan(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df = jobs.instance_utilization.rows(spark, sf_small)
    plan = _plan(df)
    assert "EqualTo(source,agent)" in plan and "LessThan(ts," in plan
    # Only the columns the aggregate needs are read from the samples.
    assert "ReadSchema: struct<resource_id:string,source:string,metric:string,ts:timestamp,value:double," \
           "account_id:string>" in plan
    assert "received_at" not in plan


def test_repartitioning_changes_nothing(spark, sf_small):
    from costscope.plans import compute
    from costscope.sources.tables import Tables
    t = Tables(spark, sf_small)
    a = compute.instance_utilization(t.accounts, t.clouds, t.cloud_catalog, t.instances, t.metric_samples)
    b = compute.instance_utilization(t.accounts, t.clouds, t.cloud_catalog, t.instances.repartition(7),
                                     t.metric_samples.repartition(13))
    key = lambda r: (r.account_id, r.href)
    ra, rb = sorted(a.collect(), key=key), sorted(b.collect(), key=key)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for f in ("cpu_max", "cpu_avg", "memory_max", "memory_avg", "metric_days"):
            if x[f] is None:
                assert y[f] is None
            else:
                assert abs(x[f] - y[f]) <= 1e-9 * max(1.0, abs(x[f]))
        assert x.cpu_max is None or x.cpu_avg is None or x.cpu_max >= x.cpu_avg - 1e-9
