"""Defaults and small helpers shared by the plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costscope.functions.text import col_

# Default report parameters: the monitoring month and the snapshot age cutoff.
RANGE_START = "2024-06-01T00:00:00+00:00"
RANGE_END = "2024-07-01T00:00:00+00:00"
AS_OF = "2024-07-01T00:00:00+00:00"
SNAPSHOT_CUTOFF = "2023-01-01T00:00:00+00:00"


def minus_days(as_of, days: int) -> dt.datetime:
    from costscope.functions.time import as_utc
    return as_utc(as_of) - dt.timedelta(days=days)


def spread_nulls(key: Column | str, unique: Column | str) -> Column:
    """A join key whose nulls are replaced by distinct never-matching values.

    An outer join sends every null key to one partition; giving each null
    row its own impossible key spreads them over all partitions instead.
    """
    return F.coalesce(col_(key), F.concat(F.lit("\u0000"), col_(unique)))


def in_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows of ``df`` whose account_id is in ``accounts`` (a semi join)."""
    return df.join(accounts.select("account_id"), "account_id", "left_semi")
