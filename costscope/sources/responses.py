"""Landed provider responses: metric points and inventories out of JSON bodies.

Each row of the response table holds one API response as text. Bodies are read
with declared schemas into *entries*. A response whose body is not exactly one
JSON object with its list has none and is set aside whole. If several responses
tell of the same thing, the one fetched last counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costscope.operators.linked import landed
from costscope.sources.schemas import EXTENSION

# The list that each kind of response holds, in Spark's schema text. Nested parts kept as text are only tested for null.
METRIC_BODIES = {
    "cloudwatch_statistics": "Datapoints array<struct<Timestamp: string, Average: double, Sum: double, "
                             "Maximum: double, Minimum: double>>",
    "azure_metric": "MetricValues array<struct<Timestamp: string, Average: double, Sum: double, Maximum: double, "
                    "Minimum: double>>",
    "monitoring_data": "variables_data array<struct<points: array<double>>>",
}
INVENTORY_BODIES = {
    "ec2_instances": "Reservations array<struct<Instances: array<struct<InstanceId: string, State: struct<Name: string>>>>>",
    "workspaces": "Workspaces array<struct<WorkspaceId: string, State: string>>",
    "azure_vms": "value array<struct<Id: string, Name: string, Location: string, PowerState: string, OSProfile: "
                 "struct<WindowsConfiguration: string, LinuxConfiguration: string>, Extensions: array<struct<"
                 "Name: string, ProvisioningState: string, PublicSettings: string>>>>",
}
STATISTICS = ("Average", "Sum", "Maximum", "Minimum")
POINT_SECONDS = 20
LATEST = ("fetched_at", "response_id")
SERIES = ("kind", "scope", "resource_id", "metric")
DETAILS = ("state", "name", "location", "os_type", "extensions")
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _list_of(body: str) -> Column:
    """The list that a body holds, null if the body is anything but one complete object with that list.

    A JSON reader stops after the first value it finds. So the body is read as
    the first of two elements, and the second, a mark made from the body itself,
    must follow.
    """
    name, mark = body.split(" ")[0], F.xxhash64("body").cast("string")
    both = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(',{"_mark":"'), mark, F.lit('"}]')),
                       f"array<struct<{name}: {body[len(name) + 1:]}, _mark: string>>", STRICT_JSON)
    return F.when((F.size(both) == 2) & (F.get(both, F.lit(1))["_mark"] == mark), F.get(both, F.lit(0))[name])


def _with_entries(responses: DataFrame, bodies: dict[str, str], entries: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Responses of the given kinds with ``entries``; only those without any keep their body."""
    kind = F.col("kind")
    found = F.coalesce(*[F.when(kind == k, entries[k](_list_of(body))) for k, body in bodies.items()])
    return responses.where(kind.isin(*bodies)).withColumn("entries", found) \
        .withColumn("body", F.when(F.col("entries").isNull(), F.col("body")))


def with_points(responses: DataFrame) -> DataFrame:
    """Metric responses with their values as ``entries``: time, statistic and value."""
    known = F.col("resource_id").isNotNull() & F.col("metric").isNotNull()

    def statistics(points: Column) -> Column:
        each = F.transform(points, lambda p: F.array(*[F.struct(
            p["Timestamp"].try_cast("timestamp").alias("ts"), F.lit(s).alias("statistic"), p[s].alias("value"))
            for s in STATISTICS]))
        return F.when(known, F.flatten(each))

    def values(lists: Column) -> Column:
        def at(i: Column) -> Column:
            return F.timestamp_micros(F.unix_micros("start_at") + i.cast("long") * POINT_SECONDS * 1_000_000)

        return F.when(known & F.col("start_at").isNotNull(), F.transform(
            F.get(lists, F.lit(0))["points"],
            lambda v, i: F.struct(at(i).alias("ts"), F.lit("Value").alias("statistic"), v.alias("value"))))

    return _with_entries(responses, METRIC_BODIES, {
        "cloudwatch_statistics": statistics, "azure_metric": statistics, "monitoring_data": values})


def with_resources(responses: DataFrame) -> DataFrame:
    """Inventory responses with the resources they list as ``entries``."""
    none = F.lit(None).cast("string")

    def resource(id_: Column, state: Column, name=none, location=none, os_type=none,
                 extensions=F.lit(None).cast(f"array<{EXTENSION.simpleString()}>")) -> Column:
        return F.struct(id_.alias("resource_id"), state.alias("state"), name.alias("name"), location.alias("location"),
                        os_type.alias("os_type"), extensions.alias("extensions"))

    def instances(reservations: Column) -> Column:
        lists = F.filter(F.transform(reservations, lambda x: x["Instances"]), lambda x: x.isNotNull())
        return F.transform(F.flatten(lists), lambda r: resource(r["InstanceId"], r["State"]["Name"]))

    def workspaces(rows: Column) -> Column:
        return F.transform(rows, lambda r: resource(r["WorkspaceId"], r["State"]))

    def machine(r: Column) -> Column:
        os_type = F.when(r["OSProfile"]["WindowsConfiguration"].isNotNull(), "Windows") \
            .when(r["OSProfile"]["LinuxConfiguration"].isNotNull(), "Linux")
        extensions = F.transform(F.coalesce(r["Extensions"], F.array()), lambda e: F.struct(
            e["Name"].alias("name"), e["ProvisioningState"].alias("provisioning_state"),
            e["PublicSettings"].alias("public_settings")))
        return resource(r["Id"], r["PowerState"], r["Name"], r["Location"], os_type, extensions)

    return _with_entries(responses, INVENTORY_BODIES, {
        "ec2_instances": instances, "workspaces": workspaces, "azure_vms": lambda rows: F.transform(rows, machine)})


def unreadable(parsed: DataFrame) -> DataFrame:
    """The responses that are set aside, as they came."""
    return parsed.where(F.col("entries").isNull()).drop("entries")


def all_points(parsed: DataFrame) -> DataFrame:
    """Every value of every response, with the response it came from."""
    return parsed.select(*SERIES, *LATEST, F.explode("entries").alias("e")).select(*SERIES, "e.*", *LATEST) \
        .where(F.col("ts").isNotNull() & F.col("value").isNotNull())


def latest_points(points: DataFrame) -> DataFrame:
    """One row per series, time and statistic."""
    key = [*SERIES, "ts", "statistic"]
    return points.groupBy(*key).agg(F.max(F.struct(*LATEST, "value")).alias("last")).select(*key, "last.*")


def all_resources(parsed: DataFrame) -> DataFrame:
    """Every resource of every response, with the response it came from."""
    return parsed.select("kind", "scope", *LATEST, F.explode("entries").alias("e")) \
        .select("kind", "scope", "e.*", *LATEST).where(F.col("resource_id").isNotNull())


def latest_resources(resources: DataFrame) -> DataFrame:
    """One row per kind, scope and resource."""
    key = ["kind", "scope", "resource_id"]
    return resources.groupBy(*key).agg(F.max(F.struct(*LATEST, *DETAILS)).alias("last")).select(*key, "last.*")


def metric_points(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(points, responses set aside): one row per series, time and statistic. Bodies are read once."""
    parsed = landed(with_points(responses), "responses")
    return latest_points(all_points(parsed)).drop(*LATEST), unreadable(parsed)


def provider_resources(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(resources, responses set aside): every EC2 instance, WorkSpace and Azure VM as last seen. Bodies are read once."""
    parsed = landed(with_resources(responses), "responses")
    return latest_resources(all_resources(parsed)).drop(*LATEST), unreadable(parsed)
