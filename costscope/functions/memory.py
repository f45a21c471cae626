"""Parse instance-type memory text into bytes.

A bare number ("3840", "512.5") is megabytes; a number followed by optional
spaces and KB, MB, GB or TB (any case) uses powers of 1024. Anything else,
such as "15 GiB", "about 4 GB", an empty string or null, is unknown (null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costscope.functions.text import col_

# Multipliers for the recognised unit suffixes (binary, as the platform reports them).
UNIT_BYTES = {"KB": 1024.0, "MB": 1024.0 ** 2, "GB": 1024.0 ** 3, "TB": 1024.0 ** 4}

MEMORY_PATTERN = r"^([0-9]+(\.[0-9]+)?)\s*([A-Za-z]*)$"


def memory_bytes(text: Column | str) -> Column:
    t = F.trim(col_(text))
    matched = t.rlike(MEMORY_PATTERN)
    number = F.regexp_extract(t, MEMORY_PATTERN, 1).try_cast("double")
    unit = F.upper(F.regexp_extract(t, MEMORY_PATTERN, 3))
    factor = F.when(unit == "", F.lit(UNIT_BYTES["MB"]))
    for name, mult in UNIT_BYTES.items():
        factor = factor.when(unit == name, F.lit(mult))
    return F.when(matched, number * factor).cast("double")
