"""Provider responses parsed as they arrive, kept as current tables.

Which response counts depends only on when it was fetched, so responses may
come in any order, in batches of any size and more than once. A batch that is
repeated after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.operators.daily import DailyTable
from costscope.operators.linked import landed
from costscope.operators.versions import read_version, write_version
from costscope.sources import responses as R
from costscope.streaming.feed import table_stream

POINTS = "kind string, scope string, resource_id string, metric string, ts timestamp, statistic string, " \
         "fetched_at timestamp, response_id string, value double, day date"
REJECTED = "response_id string, kind string, scope string, resource_id string, metric string, start_at timestamp, " \
           "fetched_at timestamp, body string, day date"


def take_in(batch: DataFrame, batch_id: int, path: str) -> None:
    """Merge one batch of responses into the points, the resources and the responses set aside below ``path``."""
    spark = batch.sparkSession
    metrics, inventory = landed(R.with_points(batch), "responses"), landed(R.with_resources(batch), "responses")
    DailyTable(spark, f"{path}/points", POINTS).merge(
        R.latest_points(R.all_points(metrics)).withColumn("day", F.to_date("ts")),
        lambda rows: R.latest_points(rows).withColumn("day", F.to_date("ts")), batch_id)
    DailyTable(spark, f"{path}/unreadable", REJECTED).merge(
        R.unreadable(metrics).unionByName(R.unreadable(inventory)).withColumn("day", F.to_date("fetched_at")),
        lambda rows: rows.dropDuplicates(["response_id"]), batch_id)
    found = R.all_resources(inventory)
    known = read_version(spark, f"{path}/resources", found.schema)
    write_version(R.latest_resources(found if known is None else known.unionByName(found)).select(*found.columns),
                  f"{path}/resources")


def update(spark: SparkSession, source_path: str, path: str, max_files_per_trigger: int | None = None) -> None:
    """Take in the responses that have landed since the last run."""
    table_stream(spark, source_path, max_files_per_trigger, "api_responses").writeStream \
        .option("checkpointLocation", f"{path}/checkpoint").trigger(availableNow=True) \
        .foreachBatch(lambda df, batch_id: take_in(df, batch_id, path)).start().awaitTermination()


def points(spark: SparkSession, path: str) -> DataFrame:
    """The current points: one row per series, time and statistic."""
    return DailyTable(spark, f"{path}/points", POINTS).read().select(*R.SERIES, "ts", "statistic", "value")
