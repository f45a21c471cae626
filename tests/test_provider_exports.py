"""Raw provider exports flatten to the long tables the reports read (files built here)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from costscope.sources.provider import (
    read_agent_points,
    read_azure_metric,
    read_cloudwatch_statistics,
    read_provider_inventory,
)


def write(obj) -> str:
    folder = tempfile.mkdtemp(prefix="export-")
    with open(os.path.join(folder, "part.json"), "w") as f:
        json.dump(obj, f)
    return folder


def test_ec2_and_workspaces(spark):
    ec2 = write({"Reservations": [{"Instances": [{"InstanceId": "i-1", "State": {"Name": "running"}},
                                                 {"InstanceId": "i-2", "State": {"Name": "stopped"}}]},
                                  {"Instances": []}]})
    got = sorted(tuple(r) for r in read_provider_inventory(spark, ec2, "instance", "eu-west-1").collect())
    assert got == [("eu-west-1", "instance", "i-1", "running"), ("eu-west-1", "instance", "i-2", "stopped")]
    ws = write({"Workspaces": [{"WorkspaceId": "ws-1", "State": "AVAILABLE"}]})
    assert read_provider_inventory(spark, ws, "workspace", "us-east-1").collect()[0].resource_id == "ws-1"


def test_cloudwatch_and_azure_points(spark):
    cw = write({"Label": "CPUUtilization", "Datapoints": [
        {"Timestamp": "2024-06-17T00:00:00Z", "Average": 5.0, "Maximum": 9.0, "Sum": 10.0, "Minimum": 1.0}]})
    r = read_cloudwatch_statistics(spark, cw, "i-1", "CPUUtilization", "us-east-1").collect()[0]
    assert (r.average, r.maximum, r.ts) == (5.0, 9.0, dt.datetime(2024, 6, 17))
    az = write({"MetricValues": [{"Timestamp": "2024-06-17T00:01:00Z", "Average": 2.5, "Maximum": 3.0},
                                 {"Timestamp": "2024-06-17T00:02:00Z", "Average": None, "Maximum": None}]})
    rows = read_azure_metric(spark, az, "/vm/a", "\\Memory\\UsedMemory").collect()
    assert [x.average for x in rows] == [2.5, None]


def test_agent_points_get_times_from_position(spark):
    ag = write({"variables_data": [{"points": [90.0, None, 10.0]}]})
    rows = read_agent_points(spark, ag, "1", "/i/1", "cpu-0:cpu-idle", "2024-06-01").collect()
    assert [(x.ts, x.value) for x in rows] == [(dt.datetime(2024, 6, 1, 0, 0, 0), 90.0),
                                                (dt.datetime(2024, 6, 1, 0, 0, 20), None),
                                                (dt.datetime(2024, 6, 1, 0, 0, 40), 10.0)]
