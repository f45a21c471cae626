"""Readers for raw nested exports of provider APIs, flattened to long tables.

The exports carry no scope of their own (the region, resource and time range
were request parameters), so callers pass the scope, or lay the files out in
``region=<name>`` folders for partition discovery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType, TimestampType

from costscope.functions.time import as_utc


def _struct(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Shapes of the raw exports, limited to the fields the reports read.
EC2_INSTANCE = _struct(("InstanceId", StringType()), ("State", _struct(("Name", StringType()))))
EC2_DESCRIBE = _struct(("Reservations", ArrayType(_struct(("Instances", ArrayType(EC2_INSTANCE))))))
WORKSPACES_DESCRIBE = _struct(("Workspaces", ArrayType(_struct(("WorkspaceId", StringType()),
                                                                ("State", StringType())))))
CLOUDWATCH_STATISTICS = _struct(("Label", StringType()), ("Datapoints", ArrayType(_struct(
    ("Timestamp", TimestampType()), ("Average", DoubleType()), ("Sum", DoubleType()),
    ("Maximum", DoubleType()), ("Minimum", DoubleType()), ("Unit", StringType())))))
AZURE_METRIC = _struct(("MetricValues", ArrayType(_struct(
    ("Timestamp", TimestampType()), ("Average", DoubleType()), ("Maximum", DoubleType()),
    ("Minimum", DoubleType()), ("Total", DoubleType())))))
AGENT_DATA = _struct(("variables_data", ArrayType(_struct(("points", ArrayType(DoubleType()))))))


def _read_json(spark: SparkSession, path: str, schema: StructType, with_region: bool) -> DataFrame:
    s = StructType(schema.fields + ([StructField("region", StringType(), True)] if with_region else []))
    return spark.read.schema(s).option("multiLine", True).json(path)


def _scope(df: DataFrame, region: str | None) -> DataFrame:
    return df.withColumn("region", F.lit(region)) if region is not None else df


def read_provider_inventory(spark: SparkSession, path: str, kind: str, region: str | None = None) -> DataFrame:
    """Flatten EC2 ``Reservations[].Instances[]`` or ``Workspaces[]`` into (region, kind, resource_id, state)."""
    if kind == "instance":
        raw = _scope(_read_json(spark, path, EC2_DESCRIBE, region is None), region)
        flat = raw.select("region", F.explode("Reservations").alias("r")) \
                  .select("region", F.explode("r.Instances").alias("i")) \
                  .select("region", F.col("i.InstanceId").alias("resource_id"), F.col("i.State.Name").alias("state"))
    elif kind == "workspace":
        raw = _scope(_read_json(spark, path, WORKSPACES_DESCRIBE, region is None), region)
        flat = raw.select("region", F.explode("Workspaces").alias("w")) \
                  .select("region", F.col("w.WorkspaceId").alias("resource_id"), F.col("w.State").alias("state"))
    else:
        raise ValueError(f"unknown inventory kind {kind!r}")
    return flat.select("region", F.lit(kind).alias("kind"), "resource_id", "state")


def read_cloudwatch_statistics(spark: SparkSession, path: str, resource_id: str, metric: str,
                               region: str | None = None) -> DataFrame:
    """``Datapoints[]`` of one get-metric-statistics export as one row per datapoint."""
    raw = _scope(_read_json(spark, path, CLOUDWATCH_STATISTICS, region is None), region)
    return raw.select("region", F.inline("Datapoints")).select(
        F.lit(resource_id).alias("resource_id"), F.lit(metric).alias("metric"), "region",
        F.col("Timestamp").alias("ts"), F.col("Average").alias("average"), F.col("Sum").alias("sum"),
        F.col("Maximum").alias("maximum"), F.col("Minimum").alias("minimum"))


def read_azure_metric(spark: SparkSession, path: str, resource_id: str, metric: str) -> DataFrame:
    """``MetricValues[]`` of one Azure metric export as one row per one-minute value."""
    raw = spark.read.schema(AZURE_METRIC).option("multiLine", True).json(path)
    return raw.select(F.inline("MetricValues")).select(
        F.lit(resource_id).alias("resource_id"), F.lit(metric).alias("metric"),
        F.col("Timestamp").alias("ts"), F.col("Average").alias("average"), F.col("Maximum").alias("maximum"),
        F.col("Minimum").alias("minimum"), F.col("Total").alias("sum"))


def read_agent_points(spark: SparkSession, path: str, account_id: str, resource_id: str, metric: str,
                      start: str | dt.datetime, step_seconds: int = 20) -> DataFrame:
    """Monitoring-data ``variables_data[].points[]`` as samples; point i is at start + i * step."""
    start_us = int(as_utc(start).timestamp() * 1_000_000)
    raw = spark.read.schema(AGENT_DATA).option("multiLine", True).json(path)
    pts = raw.select(F.explode("variables_data").alias("v")).select(F.posexplode("v.points").alias("pos", "value"))
    return pts.select(
        F.lit(resource_id).alias("resource_id"), F.lit("agent").alias("source"),
        F.lit("monitoring").alias("namespace"), F.lit(metric).alias("metric"),
        F.timestamp_micros(F.lit(start_us) + F.col("pos") * F.lit(step_seconds * 1_000_000)).alias("ts"),
        F.col("value"), F.lit(account_id).alias("account_id"), F.lit(None).cast("string").alias("region"))
