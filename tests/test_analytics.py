"""Jobs without reference SQL, checked against brute force or their stated error bounds."""

from __future__ import annotations

from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from costscope import jobs
from costscope.plans.analytics import usage_profile_clusters

from compare import TABLES


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_components_match_union_find(spark, sf_small):
    got = {(r.account_id, r.href): (r.component_id, r.component_size)
           for r in jobs.resource_dependency_components(spark, sf_small).collect()}
    con = duck(sf_small)
    cur = lambda t, cols: con.sql(f"SELECT {cols} FROM {t} QUALIFY row_number() OVER "
                                  f"(PARTITION BY account_id, href ORDER BY exported_at DESC) = 1").fetchall()
    inst = {(a, h) for a, h in cur("instances", "account_id, href")}
    vols = {(a, c, h) for a, c, h in cur("volumes", "account_id, cloud_href, href")}
    snaps = cur("snapshots", "account_id, cloud_href, href, parent_volume_href")
    nodes = inst | {(a, h) for a, _, h in vols} | {(a, h) for a, _, h, _ in snaps}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    vol_keys = {(a, h) for a, _, h in vols}
    by_lower = {(a, c, h.lower()): h for a, c, h in vols}
    for a, ih, vh in con.sql("SELECT account_id, instance_href, volume_href FROM volume_attachments").fetchall():
        if (a, ih) in inst and (a, vh) in vol_keys:
            union((a, ih), (a, vh))
    for a, c, h, p in snaps:
        if p is not None and (a, c, p.lower()) in by_lower:
            union((a, h), (a, by_lower[(a, c, p.lower())]))
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    expected = {}
    for group in members.values():
        label = min(h for _, h in group)
        for n in group:
            expected[n] = (label, len(group))
    assert got == expected


def test_approx_distinct_within_five_percent(spark, sf_small):
    got = {(r.source, r.day): r.approx_resources for r in jobs.approx_distinct_series(spark, sf_small).collect()}
    exact = dict(((s, d), n) for s, d, n in duck(sf_small).sql(
        "SELECT source, CAST(ts AS DATE), count(DISTINCT resource_id) FROM metric_samples GROUP BY ALL").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_percentiles_rank_bound(spark, sf_small):
    rows = jobs.approx_cpu_percentiles(spark, sf_small).collect()
    values = defaultdict(list)
    for a, r, _ts, v in duck(sf_small).sql(
            "SELECT DISTINCT account_id, resource_id, ts, 100.0 - value FROM metric_samples WHERE source = 'agent' "
            "AND metric = 'cpu-0:cpu-idle' AND value IS NOT NULL AND ts >= TIMESTAMPTZ '2024-06-01 00:00:00+00' "
            "AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'").fetchall():
        values[(a, r)].append(v)
    assert len(rows) == len(values)
    for row in rows:
        vs = sorted(values[(row.account_id, row.resource_id)])
        n = len(vs)
        assert row.n == n and row.p50 <= row.p95 <= row.p99
        for q, p in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if abs(v - p) < 1e-9]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_cluster_and_forecast_shapes(spark, sf_small):
    util = jobs.instance_utilization(spark, sf_small).filter("cpu_avg IS NOT NULL")
    clusters = jobs.usage_profile_clusters(spark, sf_small)
    assert clusters.count() == util.count()
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2, 3}
    fc = jobs.usage_forecast(spark, sf_small)
    per = fc.groupBy("account_id", "resource_id").count().collect()
    assert per and all(r["count"] == 14 for r in per)
    assert fc.filter("cpu_busy_forecast < 0 OR cpu_busy_forecast > 100").count() == 0


def test_components_of_tables_too_large_to_broadcast(spark, sf_small):
    name = "spark.sql.autoBroadcastJoinThreshold"
    expected, before = sorted(jobs.resource_dependency_components(spark, sf_small).collect()), spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        assert sorted(jobs.resource_dependency_components(spark, sf_small).collect()) == expected
    finally:
        spark.conf.set(name, before)


def test_clusters_compute_their_measures_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def measure(i):
        computed.add(1)
        return float(i * i)

    rows = spark.range(1, 21).select(F.lit("1").alias("account_id"), F.col("id").cast("string").alias("href"),
                                     measure("id").alias("cpu_avg"), F.lit(99.0).alias("cpu_max"),
                                     F.lit(None).cast("double").alias("memory_avg"))
    assert usage_profile_clusters(rows).count() == 20
    assert computed.value <= 40  # the filter may compute a measure of its own
