"""Column policy of a study: columns never released (drop), kept in the layout but blanked
(mask), and free text listed for disclosure review (review).

The policy table is small and fixed, so a study's rows are read once to the driver and
turned into projections; the data itself is never collected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Policy:
    study: str
    # table name (None: every table) -> column names
    drop: dict = field(default_factory=dict)
    mask: dict = field(default_factory=dict)
    review: dict = field(default_factory=dict)

    def columns(self, action: str, table: str | None) -> list[str]:
        by_table = getattr(self, action)
        out = list(by_table.get(None, []))
        if table is not None:
            out += [c for c in by_table.get(table, []) if c not in out]
        return out


def load_policy(policy: DataFrame, study: str) -> Policy:
    rows = policy.where(F.col("study") == study).select("table_name", "column_name", "action").collect()
    acc: dict[str, dict] = {"drop": {}, "mask": {}, "review": {}}
    for r in rows:
        if r.action in acc:
            acc[r.action].setdefault(r.table_name, [])
            if r.column_name not in acc[r.action][r.table_name]:
                acc[r.action][r.table_name].append(r.column_name)
    return Policy(study, acc["drop"], acc["mask"], acc["review"])


def apply_policy(df: DataFrame, policy: Policy, table: str | None = None) -> DataFrame:
    """Drop denied columns and blank masked ones (keeping their type and position)."""
    drop = set(policy.columns("drop", table))
    mask = set(policy.columns("mask", table))
    cols = []
    for f in df.schema.fields:
        if f.name in drop:
            continue
        if f.name in mask:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(cols)
