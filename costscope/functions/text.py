"""Case-insensitive matching, defaults and list rendering.

Labels in the exports come in mixed case ('AzureRM' and 'azureRM', 'available'
and 'Available'), and the reports compare them ignoring case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
NOT_AVAILABLE = "N/A"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equals_ci(c: Column | str, text: str) -> Column:
    """``c`` equals ``text`` ignoring case; null stays null."""
    return F.lower(col_(c)) == F.lit(text.lower())


def starts_with_ci(c: Column | str, prefix: str) -> Column:
    return F.lower(col_(c)).startswith(prefix.lower())


def contains_ci(c: Column | str, fragment: str) -> Column:
    return F.lower(col_(c)).contains(fragment.lower())


def default_if_blank(c: Column | str, default: str = UNKNOWN) -> Column:
    """Replace null or empty text by ``default``; padded text is kept as is."""
    return F.coalesce(F.nullif(col_(c), F.lit("")), F.lit(default))


# Provider families recognised from a cloud's display name, tested in this order
# by case-insensitive prefix; 'EC2' clouds are AWS regions.
CLOUD_FAMILY_PREFIXES = [("azurerm", "AzureRM"), ("azure", "Azure"), ("aws", "AWS"),
                         ("ec2", "AWS"), ("google", "Google")]


def cloud_family(display_name: Column | str) -> Column:
    """'AzureRM', 'Azure', 'AWS', 'Google' or 'other'."""
    name = F.lower(col_(display_name))
    expr = None
    for prefix, family in CLOUD_FAMILY_PREFIXES:
        cond = name.startswith(prefix)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr.otherwise(F.lit("other"))


def quoted_list(names: Column | str) -> Column:
    """Render a list as ``"a","b"``; an empty or null list renders ``""``.

    Inner quotes are not escaped, matching the established report text.
    """
    arr = F.coalesce(col_(names), F.array().cast("array<string>"))
    return F.concat(F.lit('"'), F.array_join(arr, '","'), F.lit('"'))


def join_spaces(values: Column | str) -> Column:
    """Join array elements with one space; null or empty gives ''."""
    return F.coalesce(F.array_join(col_(values), " "), F.lit(""))


def list_contains_ci(values: Column | str, item: str) -> Column:
    """True iff the string array holds ``item`` ignoring case; a null list gives false."""
    target = item.lower()
    return F.coalesce(F.exists(col_(values), lambda x: F.lower(x) == F.lit(target)), F.lit(False))
