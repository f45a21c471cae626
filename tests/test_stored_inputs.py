"""Raw inventory records and samples stored by series give what the landed tables give."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from costscope import jobs
from costscope.plans.compute import instance_utilization
from costscope.sources import links

from compare import diff


@pytest.mark.parametrize("table", sorted(links.REFERENCES))
def test_raw_records_give_the_rows_of_the_landed_table(spark, odd_dir, table):
    landed = jobs._t(spark, odd_dir).__getattr__(table)
    each = F.array(F.struct(F.lit("account").alias("rel"), F.lit("/a").alias("href")), *[
        F.struct(F.lit(rel.upper()).alias("rel"), F.col(column).alias("href")) for column, rel in links.REFERENCES[table].items()])
    raw = landed.withColumn("links", F.filter(F.reverse(each), lambda x: x["href"].isNotNull())).drop(*links.REFERENCES[table])
    path = tempfile.mkdtemp(prefix="records-") + "/raw"
    raw.write.json(path, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", ignoreNullFields=False)
    rows, aside = links.landed_rows(links.read_records(spark, path, table), table)
    assert rows.columns == landed.columns and aside.count() == 0
    assert sorted(map(str, rows.collect())) == sorted(map(str, landed.collect()))


def test_links_that_repeat_differ_in_case_or_are_missing(spark):
    rows = [("volume", "1", "c", None, [("Volume_Type", "/t1"), ("SELF", "/v"), ("volume_type", "/t2"), ("instance_type", "/no")]),
            ("volume", "1", "c", None, [("Volume_Type", "/t1"), ("SELF", "/v"), ("volume_type", "/t2"), ("instance_type", "/no")]),
            ("snapshot", "1", "c", None, [("parent_volume", "/v"), (None, "/x"), ("self", "/s")]),
            ("instance", "1", "c", None, [("instance_type", "/t")]), ("instance", "2", "c", None, None), ("instance", "3", "c", None, [])]
    found, aside = links.resolved(spark.createDataFrame(rows, links.RECORD))
    assert sorted((r.href, r.type_href, r.parent_volume_href) for r in found.collect()) == [
        ("/s", None, "/v"), ("/v", "/t1", None)]
    assert sorted(r.account_id for r in aside.collect()) == ["1", "2", "3"]
