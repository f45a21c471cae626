"""Provider responses and monthly costs: hand-worked cases."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from costscope import jobs
from costscope.plans import costs
from costscope.sources.responses import metric_points, provider_resources
from costscope.sources.schemas import SCHEMAS

UTC = dt.timezone.utc
T0, T1 = dt.datetime(2024, 6, 1, tzinfo=UTC), dt.datetime(2024, 6, 2, tzinfo=UTC)


def responses(spark, rows):
    return spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)], SCHEMAS["api_responses"])


def test_points_of_three_services(spark):
    stats = '{"Label": "x", "Datapoints": [{"Timestamp": "2024-06-01T00:05:00Z", "Average": %s, "Maximum": null}]}'
    good = [("cloudwatch_statistics", "eu", "i-1", "cpu", None, T0, stats % 1.5),
            ("cloudwatch_statistics", "eu", "i-1", "cpu", None, T1, stats % 2.5),
            ("azure_metric", "s", "vm", "mem", None, T0, '{"MetricValues": []}'),
            ("monitoring_data", "1", "a", "idle", T0, T0, '{"variables_data": [{"variable": "v", "points": [1, null, 3]}]}')]
    bad = [("azure_metric", "s", "vm", "mem", None, T0, b) for b in
           (None, "", '{"MetricValues": [{"Timestamp": "2024-06-01T00:0', '{"message": "Rate exceeded"}', "[1]")]
    bad += [("cloudwatch_statistics", "eu", None, "cpu", None, T0, stats % 1), good[3][:4] + (None,) + good[3][5:]]
    points, rejected = metric_points(responses(spark, good + bad))
    assert sorted((r.resource_id, r.ts.replace(tzinfo=UTC), r.statistic, r.value) for r in points.collect()) == [
        ("a", T0, "Value", 1.0), ("a", T0 + dt.timedelta(seconds=40), "Value", 3.0),
        ("i-1", T0 + dt.timedelta(minutes=5), "Average", 2.5)]
    assert sorted(int(r.response_id) for r in rejected.collect()) == list(range(4, 11))


def test_only_one_complete_object_is_a_response(spark):
    body = '{"MetricValues": [{"Timestamp": "2024-06-01T00:00:00Z", "Average": 1.5}]}'
    good = [body, "\n\t " + body + " \n", '{"other": {"a": [1]}, ' + body[1:]]
    bad = [body + " x", body + body, body + "," + body, body + "]", "[" + body + "]", body[:-1], body + "}",
           body.replace('"', "'"), body[:-1] + ', "n": NaN}', '{"MetricValues": null}', '{"MetricValues": "x"}',
           body + ', "x": {}', '"text"', "1", " "]
    points, rejected = metric_points(responses(
        spark, [("azure_metric", "s", f"vm{i}", "mem", None, T0, b) for i, b in enumerate(good + bad)]))
    assert sorted(r.resource_id for r in points.collect()) == ["vm0", "vm1", "vm2"]
    assert sorted(r.body for r in rejected.collect()) == sorted(bad)


def test_resources_of_three_services(spark):
    vm = ('{"value": [{"Id": "/vm", "Name": "n", "Location": "eu", "PowerState": "VM running", "OSProfile": '
          '{"WindowsConfiguration": null, "LinuxConfiguration": {"k": 1}}, "Extensions": [{"Name": "e", '
          '"ProvisioningState": "Succeeded", "PublicSettings": "{\\"a\\": 1}"}]}, {"Name": "no id"}]}')
    rows = [("ec2_instances", "eu", None, None, None, T1,
             '{"Reservations": [{"Instances": null}, {"Instances": [{"InstanceId": "i-1", "State": {"Name": "running"}}]}]}'),
            ("ec2_instances", "eu", None, None, None, T0,
             '{"Reservations": [{"Instances": [{"InstanceId": "i-1", "State": {"Name": "stopped"}}, {"InstanceId": "i-2"}]}]}'),
            ("workspaces", "eu", None, None, None, T0, '{"Workspaces": [{"WorkspaceId": "ws-1", "State": "AVAILABLE"}]}'),
            ("azure_vms", "s", None, None, None, T0, vm), ("azure_vms", "s", None, None, None, T1, '{"error": 1}')]
    found, rejected = provider_resources(responses(spark, rows))
    got = {r.resource_id: r for r in found.collect()}
    assert {k: v.state for k, v in got.items()} == {"i-1": "running", "i-2": None, "ws-1": "AVAILABLE", "/vm": "VM running"}
    assert got["/vm"].os_type == "Linux" and got["i-1"].extensions is None
    assert [tuple(e) for e in got["/vm"].extensions] == [("e", "Succeeded", '{"a": 1}')]
    assert [r.response_id for r in rejected.collect()] == ["4"]


def test_price_in_force_and_general_rate(spark):
    def when(*day):
        return dt.datetime(*day, tzinfo=UTC)

    prices = spark.createDataFrame([
        ("c", "volume_type", "ssd", "gb-month", 1.0, when(2024, 1, 1)), ("c", "volume_type", "ssd", "gb-month", 2.0, when(2024, 6, 1)),
        ("c", "volume_type", "ssd", "gb-month", 9.0, when(2025, 1, 1)), ("c", "volume_type", "*", "gb-month", 0.5, when(2024, 1, 1)),
        ("c", "instance_type", "*", "hour", 7.0, when(2024, 1, 1)), ("c", "instance_type", "m", "hour", 0.1, when(2024, 1, 1))],
        SCHEMAS["price_list"])
    rows = spark.createDataFrame([("ssd", "volume_type", 10), ("hdd", "volume_type", 10), (None, "volume_type", 10),
                                  ("m", "instance_type", None), ("x", "instance_type", None)], "type_name string, kind string, size long")
    got = costs.with_monthly_cost(rows.selectExpr("'c' as cloud_href", "*"), prices).collect()
    assert {(r.kind, r.type_name): r.monthly_cost for r in got} == {
        ("volume_type", "ssd"): 20.0, ("volume_type", "hdd"): 5.0, ("volume_type", None): 5.0,
        ("instance_type", "m"): pytest.approx(73.0), ("instance_type", "x"): None}


def test_every_resource_and_machine_counts_once(spark, sf_small):
    t = jobs._t(spark, sf_small)
    savings = jobs.monthly_savings_report(spark, sf_small)
    assert savings.count() == savings.select("category", "account_id", "href").distinct().count() == \
        jobs.idle_instances(spark, sf_small).count() + jobs.unattached_volumes.rows(spark, sf_small).count() \
        + jobs.old_snapshots.rows(spark, sf_small).count()
    shares = jobs.cost_allocation_by_tag(spark, sf_small)
    running = t.instances.where("lower(state) = 'operational'").select("account_id", "href").distinct().count()
    counted = shares.selectExpr("sum(resources)").first()[0]
    assert counted <= running + t.volumes.select("account_id", "href").distinct().count() \
        + t.snapshots.select("account_id", "href").distinct().count()
    assert shares.where("abs(total_cost - instance_cost - volume_cost - snapshot_cost) > 1e-6").count() == 0
    machines = jobs.inventory_reconciliation(spark, sf_small)
    assert machines.count() == machines.select("machine_id").distinct().count() > 0
    assert machines.where("in_platform = (platform_running is null) or in_provider = (provider_running is null)").count() == 0
