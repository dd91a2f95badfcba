"""Join helpers that keep adaptive skew handling available.

Spark's adaptive execution splits skewed partitions for inner, semi, anti and one-sided
outer joins, but not for full outer joins. ``full_outer_join`` therefore builds a full outer
equi-join from an inner join and two anti joins, each of which can be split when one key
holds a large share of the rows. NULL keys never match, as in a SQL full outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def full_outer_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` and ``right`` matched on ``left_key = right_key``; unmatched rows of
    either side (NULL keys included) appear once with the other side NULL. Column names of
    the two sides must differ."""
    matched = left.join(right, left[left_key] == right[right_key], "inner")
    only_left = left.join(right, left[left_key] == right[right_key], "left_anti")
    only_right = right.join(left, right[right_key] == left[left_key], "left_anti")
    cols = left.columns + right.columns
    pad_left = only_left.select(*left.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields])
    pad_right = only_right.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in left.schema.fields], *right.columns)
    return matched.select(*cols).unionByName(pad_left.select(*cols)).unionByName(pad_right.select(*cols))
