"""Hand-worked cases for the operators, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from costscope.functions.memory import memory_bytes
from costscope.functions.text import quoted_list
from costscope.operators import metrics as M
from costscope.operators.azure import extension_state
from costscope.operators.enrich import data_disk_counts, snapshot_parent_volume
from costscope.operators.filters import filter_older_than, filter_unattached
from costscope.operators.scope import EmptyScopeError, parse_id_list, scope_accounts
from costscope.operators.tags import tag_lists
from costscope.operators.versions import merge_latest
from costscope.plans.azure import extension_rollout_plan, inferred_memory_percent
from costscope.plans.cloudwatch import workspace_sessions, workspace_usage
from costscope.plans.quality import split_samples
from costscope.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def samples(spark, rows):
    """Sample rows: (resource_id, source, metric, ts, value[, account_id, region])."""
    full = []
    for r in rows:
        rid, source, metric, t, v = r[:5]
        acct = r[5] if len(r) > 5 else "1"
        region = r[6] if len(r) > 6 else None
        full.append((rid, source, "ns", metric, t, v, acct, region, t + dt.timedelta(seconds=5)))
    return spark.createDataFrame(full, SCHEMAS["metric_samples"])


def test_parse_id_list_trims_and_dedups():
    assert parse_id_list(" 1, 2,1,, ") == ["1", "2"]


def test_scope_accounts_org_is_exact(spark):
    acc = spark.createDataFrame(
        [("1234", "a", "77", "u", True), ("91234", "b", "77", "u", True), ("5", "c", "8", "u", True),
         ("6", "d", "77", "u", False)], SCHEMAS["accounts"])
    got = {r.account_id for r in scope_accounts(acc, "1234", "77").collect()}
    assert got == {"1234", "91234"}
    assert {r.account_id for r in scope_accounts(acc, " 5, 1234,5").collect()} == {"5", "1234"}
    with pytest.raises(EmptyScopeError):
        scope_accounts(acc, "6")


def test_filter_unattached(spark):
    schema = "status string, resource_uid string"
    df = spark.createDataFrame([("Available", None), ("available", "x@Images/y"), ("in-use", None),
                                (None, None), ("available", "SYSTEM@Microsoft.Compute/Images/z")], schema)
    assert [tuple(r) for r in filter_unattached(df).collect()] == [("Available", None)]


def test_filter_older_than_is_strict(spark):
    df = spark.createDataFrame([(ts(2022, 12, 31),), (ts(2023, 1, 1),), (None,)], "created_at timestamp")
    assert filter_older_than(df, "2023-01-01").count() == 1


def test_snapshot_parent_label(spark):
    snaps = spark.createDataFrame([("1", "c1", "s1", "/V/1"), ("1", "c1", "s2", "/v/2"), ("1", "c1", "s3", None)],
                                  "account_id string, cloud_href string, href string, parent_volume_href string")
    vols = spark.createDataFrame([("1", "c1", "/v/1"), ("1", "c2", "/v/2")],
                                 "account_id string, cloud_href string, href string")
    got = {r.href: r.parent_volume for r in snapshot_parent_volume(snaps, vols).collect()}
    assert got == {"s1": "/V/1", "s2": "Not Available", "s3": "Not Available"}


def test_tags_keep_duplicates_and_order(spark):
    # Tag text with quotes and padding is made up for the test.
    tags = spark.createDataFrame([("1", "r", 2, 'b "x"'), ("1", "r", 1, " a"), ("1", "r", 1, " a")],
                                 SCHEMAS["resource_tags"])
    row = tag_lists(tags).collect()[0]
    assert row.tags == [" a", 'b "x"'] and row.rendered == '" a","b "x""'
    empty = spark.createDataFrame([([],)], "t array<string>").select(quoted_list("t").alias("r")).collect()[0].r
    assert empty == '""'


def test_memory_parsing(spark):
    texts = ["3840", "7.5 GB", "15 GiB", "32GB", "512.5", "", None, "about 4 GB", " 1 tb ", "1024 KB"]
    df = spark.createDataFrame([(t,) for t in texts], "m string").select(memory_bytes("m").alias("b"))
    got = [r.b for r in df.collect()]
    assert got == [3840 * 2 ** 20, 7.5 * 2 ** 30, None, 32 * 2 ** 30, 512.5 * 2 ** 20, None, None, None,
                   2.0 ** 40, 1024.0 * 1024]


def test_cpu_from_idle_keeps_zero_unless_asked(spark):
    rows = [("i", "agent", M.CPU_IDLE, ts(2024, 6, 2, 0, 0, s), v) for s, v in enumerate([90.0, 50.0, 0.0, None])]
    rows.append(rows[0])  # exact repeat
    df = samples(spark, rows)
    r = M.cpu_from_idle(df, "2024-06-01", "2024-07-01").collect()[0]
    assert r.cpu_max == 100.0 and r.cpu_avg == pytest.approx(100 - 140 / 3) and r.points == 3
    z = M.cpu_from_idle(df, "2024-06-01", "2024-07-01", drop_zeros=True).collect()[0]
    assert (z.cpu_max, z.cpu_avg, z.points) == (50.0, 30.0, 2)


def test_period_statistics_align_to_start(spark):
    df = samples(spark, [("w", "cloudwatch", "UserConnected", ts(2024, 6, 1, 1), 1.0),
                         ("w", "cloudwatch", "UserConnected", ts(2024, 6, 20), 0.0)])
    got = {r.period_start.date(): r.sample_count
           for r in M.period_statistics(df, "2024-06-01", "2024-07-01", 1_209_600).collect()}
    assert got == {dt.date(2024, 6, 1): 1, dt.date(2024, 6, 15): 1}


def test_workspace_usage_takes_earliest_period_and_nulls(spark):
    inv = spark.createDataFrame([("us-east-1", "workspace", "w1", "x", ts(2024, 7, 1)),
                                 ("us-east-1", "workspace", "w2", "x", ts(2024, 7, 1))], SCHEMAS["aws_inventory"])
    s = samples(spark, [("w1", "cloudwatch", "UserConnected", ts(2024, 6, 1, 13), 1.0, None, "us-east-1"),
                        ("w1", "cloudwatch", "UserConnected", ts(2024, 6, 20), 0.0, None, "us-east-1"),
                        # Samples of another region, or of none, belong to other workspaces.
                        ("w1", "cloudwatch", "UserConnected", ts(2024, 6, 1, 14), 0.0, None, "eu-west-1"),
                        ("w2", "cloudwatch", "UserConnected", ts(2024, 6, 1, 14), 1.0, None, None)])
    got = {r.workspace_id: (r.average, r.sum) for r in workspace_usage(inv, s).collect()}
    assert got == {"w1": (1.0, 1.0), "w2": (None, None)}


def test_workspace_sessions_split_on_gap(spark):
    hours = [0, 1, 2, 5, 6]
    s = samples(spark, [("w", "cloudwatch", "UserConnected", ts(2024, 6, 1, h), 1.0, None, "r") for h in hours]
                + [("w", "cloudwatch", "UserConnected", ts(2024, 6, 1, 3), 0.0, None, "r")])
    got = sorted((r.session_start.hour, r.session_end.hour, r.samples) for r in workspace_sessions(s).collect())
    assert got == [(0, 3, 3), (5, 7, 2)]


def vm_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["azure_vms"])


def test_extension_threshold_and_rollout(spark):
    ok = [("LinuxDiagnostic", "succeeded", "x" * 301)]
    short = [("LinuxDiagnostic", "Succeeded", "x" * 300)]
    vms = vm_rows(spark, [
        ("/vm/a", "s", "a", "g", "l", "Linux", "VM running", ok),
        ("/vm/b", "s", "b", "g", "l", "linux", "VM running", short),
        ("/vm/c", "s", "c", "g", "l", "Linux", "VM deallocated", ok),
        ("/vm/d", "s", "d", "g", "l", None, None, []),
    ])
    st = {r.resource_id: (r.present, r.installed) for r in extension_state(vms).collect()}
    assert st == {"/vm/a": (True, True), "/vm/b": (True, False), "/vm/c": (True, True), "/vm/d": (False, False)}
    pre = {r.resource_id: r.action for r in extension_rollout_plan(vms, True).collect()}
    assert pre == {"/vm/b": "install_then_reboot", "/vm/d": "powered_off"}
    unchecked = {r.resource_id: r.action for r in extension_rollout_plan(vms, False).collect()}
    assert unchecked == {"/vm/b": "install_then_reboot", "/vm/c": "powered_off", "/vm/d": "powered_off"}


def test_inferred_memory_percent(spark):
    gib = 2.0 ** 30
    vms = vm_rows(spark, [("/VM/A", "s", "a", "g", "l", "Linux", "VM running", [])])
    rows = [("/vm/a", "azure_monitor", "\\Memory\\UsedMemory", ts(2024, 6, 20, 0, 0), 1 * gib),
            ("/vm/a", "azure_monitor", "\\Memory\\UsedMemory", ts(2024, 6, 20, 0, 1), 3.2 * gib),
            ("/vm/a", "azure_monitor", "\\Memory\\AvailableMemory", ts(2024, 6, 20, 0, 0), 3.25 * gib)]
    r = inferred_memory_percent(samples(spark, rows), vms, "2024-06-17", "2024-07-01").collect()[0]
    assert r.total_gb == 4.2 and r.mean_used_gb == pytest.approx(2.1) and r.mem_pct == pytest.approx(50.0)


def test_data_disk_counts(spark):
    inst = spark.createDataFrame([("1", "c", "/i/1"), ("1", "c", "/i/2")],
                                 "account_id string, cloud_href string, href string")
    clouds = spark.createDataFrame([("1", "c", "AWS US-East", [], "t")], SCHEMAS["clouds"])
    att = spark.createDataFrame([("1", "c", "/a/1", "/i/1", None, "/dev/sda1", "attached"),
                                 ("1", "c", "/a/2", "/i/1", None, "/dev/sdf", "attached"),
                                 ("1", "c", "/a/3", "/i/1", None, None, "attached")],
                                SCHEMAS["volume_attachments"])
    got = {r.href: r.data_disks for r in data_disk_counts(inst, clouds, att).collect()}
    assert got == {"/i/1": 2, "/i/2": 0}


def test_merge_latest_is_order_free_and_idempotent(spark):
    schema = "account_id string, href string, state string, exported_at timestamp"
    old = spark.createDataFrame([("1", "h", "stopped", ts(2024, 6, 24)), ("1", "g", "x", ts(2024, 6, 24))], schema)
    new = spark.createDataFrame([("1", "h", "running", ts(2024, 7, 1))], schema)
    a = merge_latest(merge_latest(old, new), new)
    b = merge_latest(new, old)
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(a) == rows(b) == [("1", "g", "x", ts(2024, 6, 24).replace(tzinfo=None)),
                                  ("1", "h", "running", ts(2024, 7, 1).replace(tzinfo=None))]


def test_earliest_point_skips_nulls(spark):
    df = samples(spark, [("r", "agent", "m", ts(2024, 6, 1), None), ("r", "agent", "m", ts(2024, 6, 2), 5.0),
                         ("q", "agent", "m", ts(2024, 6, 1), None)])
    got = {r.resource_id: (r.first_ts, r.first_value) for r in M.earliest_point(df).collect()}
    assert got["r"][1] == 5.0 and got["q"] == (None, None)


def test_workspace_sessions_do_not_depend_on_chunking(spark, sf_small):
    s = spark.read.schema(SCHEMAS["metric_samples"]).parquet(f"{sf_small}/metric_samples.parquet")
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    base = rows(workspace_sessions(s, chunk_seconds=86400 * 40))
    assert rows(workspace_sessions(s, chunk_seconds=600)) == base
    assert rows(workspace_sessions(s, chunk_seconds=3600 * 5)) == base


def test_minute_rollups_keep_their_tasks_apart(spark):
    rows = samples(spark, [("VM", "azure_monitor", "m", ts(2024, 6, 1, 0, m), 1.0) for m in range(50)])
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert M.minute_rollups(rows).rdd.getNumPartitions() == tasks > 1


def test_clean_samples_of_a_day_meet_in_one_task(spark):
    rows = samples(spark, [("r", "agent", "m", ts(2024, 6, d, h), 1.0) for d in range(1, 9) for h in range(24)] * 2)
    clean, _ = split_samples(rows)
    places = clean.withColumn("task", F.spark_partition_id()).groupBy("sample_date").agg(
        F.count("*").alias("rows"), F.count_distinct("task").alias("tasks")).collect()
    assert len(places) == 8 and {(r.rows, r.tasks) for r in places} == {(24, 1)}
    assert clean.select(F.spark_partition_id()).distinct().count() > 1
