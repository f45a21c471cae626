"""Declared schemas of the landed exports.

Every reader applies one of these instead of inferring, so a changed export
fails loudly and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S = StringType()
TS = TimestampType()
ATTRS = MapType(StringType(), StringType(), valueContainsNull=True)
STRINGS = ArrayType(StringType(), containsNull=True)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LINK = _struct(("rel", S), ("href", S))
EXTENSION = _struct(("name", S), ("provisioning_state", S), ("public_settings", S))

SCHEMAS: dict[str, StructType] = {
    "accounts": _struct(("account_id", S), ("name", S), ("org_id", S), ("account_url", S),
                        ("reachable", BooleanType())),
    "clouds": _struct(("account_id", S), ("cloud_href", S), ("display_name", S),
                      ("links", ArrayType(LINK, True)), ("tenant_uid", S)),
    "cloud_catalog": _struct(("account_id", S), ("cloud_href", S), ("href", S), ("kind", S),
                             ("name", S), ("resource_uid", S), ("memory", S), ("attributes", ATTRS)),
    "subscriptions": _struct(("subscription_id", S), ("name", S), ("resource_group", S),
                             ("storage_account", S), ("create_storage_account", S), ("location", S)),
    "instances": _struct(("account_id", S), ("cloud_href", S), ("href", S), ("name", S),
                         ("resource_uid", S), ("state", S), ("os_platform", S),
                         ("instance_type_href", S), ("private_ips", STRINGS), ("public_ips", STRINGS),
                         ("attributes", ATTRS), ("monitoring_metrics", STRINGS), ("updated_at", TS),
                         ("exported_at", TS)),
    "volumes": _struct(("account_id", S), ("cloud_href", S), ("href", S), ("name", S),
                       ("description", S), ("resource_uid", S), ("status", S), ("size", LongType()),
                       ("iops", LongType()), ("volume_type_href", S), ("volume_type_link", S),
                       ("placement_group_href", S), ("placement_group_name", S), ("created_at", TS),
                       ("updated_at", TS), ("attributes", ATTRS), ("exported_at", TS)),
    "snapshots": _struct(("account_id", S), ("cloud_href", S), ("href", S), ("name", S),
                         ("description", S), ("resource_uid", S), ("size", LongType()), ("state", S),
                         ("parent_volume_href", S), ("aws_owner_id", S), ("created_at", TS),
                         ("updated_at", TS), ("attributes", ATTRS), ("exported_at", TS)),
    "resource_tags": _struct(("account_id", S), ("resource_href", S), ("pos", IntegerType()),
                             ("name", S)),
    "volume_attachments": _struct(("account_id", S), ("cloud_href", S), ("href", S),
                                  ("instance_href", S), ("volume_href", S), ("device_id", S),
                                  ("state", S)),
    "azure_vms": _struct(("resource_id", S), ("subscription_id", S), ("name", S),
                         ("resource_group", S), ("location", S), ("os_type", S),
                         ("power_status", S), ("extensions", ArrayType(EXTENSION, True))),
    "aws_inventory": _struct(("region", S), ("kind", S), ("resource_id", S), ("state", S),
                             ("described_at", TS)),
    "metric_samples": _struct(("resource_id", S), ("source", S), ("namespace", S), ("metric", S),
                              ("ts", TS), ("value", DoubleType()), ("account_id", S), ("region", S),
                              ("received_at", TS)),
    "volume_status_log": _struct(("account_id", S), ("href", S), ("status", S), ("exported_at", TS)),
    "price_list": _struct(("cloud_href", S), ("kind", S), ("name", S), ("unit", S), ("price", DoubleType()),
                          ("valid_from", TS)),
    "daily_usage": _struct(("account_id", S), ("cloud_href", S), ("href", S), ("kind", S), ("type_name", S),
                           ("day", DateType()), ("status", S), ("hours", DoubleType()), ("size", LongType()),
                           ("cpu_max", DoubleType()), ("cpu_avg", DoubleType()), ("memory_avg", DoubleType()),
                           ("created_at", TS)),
    "api_responses": _struct(("response_id", S), ("kind", S), ("scope", S), ("resource_id", S), ("metric", S),
                             ("start_at", TS), ("fetched_at", TS), ("body", S)),
}

SAMPLE_COLUMNS = [f.name for f in SCHEMAS["metric_samples"].fields]
