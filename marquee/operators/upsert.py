"""Keyed upsert of one table into another, computed in Spark.

Semantics, on a composite key whose parts must all be non-NULL to match:

* a target row that no source row matches is kept unchanged;
* a target row matched by exactly one source row takes all of that row's
  values (NULLs included);
* a source row that matches no target row is inserted, once per source row;
* a target key matched by two or more source rows is a conflict: the merge
  either fails before anything is written or sets those source rows aside.
* nothing is deleted.

Plan: both sides are read once and meet in one shuffle on the key, where a
window counts each key's target and source rows; every row then decides for
itself whether it stays, is inserted or replaces. A key held by very many rows is
sorted by one task, on disk where it doesn't fit in memory. Rows with a NULL key part never
match, so they are dealt out by their content instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class UpsertConflictError(RuntimeError):
    """A target key is matched by more than one source row."""


@dataclass
class UpsertPlan:
    merged: DataFrame
    conflicts: DataFrame
    decided: DataFrame  # the rows of both, told apart by set_aside, for callers that write both in one pass


def _all_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def key_counts(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., target_rows, source_rows) for every non-NULL key on either side."""
    t = target.where(_all_present(keys)).select(*keys, F.lit(1).alias("_t"), F.lit(0).alias("_s"))
    s = source.where(_all_present(keys)).select(*keys, F.lit(0).alias("_t"), F.lit(1).alias("_s"))
    return t.unionByName(s).groupBy(*keys).agg(
        F.sum("_t").cast("long").alias("target_rows"),
        F.sum("_s").cast("long").alias("source_rows"))


def plan_upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> UpsertPlan:
    """Build the merged table and the conflicting source rows, lazily.

    ``merged`` excludes conflicting source rows and keeps the target rows they
    would have replaced, which is the quarantine behaviour; callers that must
    fail on conflicts check ``conflicts`` first.
    """
    columns = target.columns
    rows = (target.select(*columns, F.lit(0).alias("_new"))
            .unionByName(source.select(*columns, F.lit(1).alias("_new"))))
    keyed = _all_present(keys)
    same_key = Window.partitionBy(*keys, F.when(~keyed, F.xxhash64(*columns)))
    rows = rows.select("*", F.sum("_new").over(same_key).alias("source_rows"),
                       F.sum(1 - F.col("_new")).over(same_key).alias("target_rows"))
    conflict = keyed & (F.col("target_rows") >= 1) & (F.col("source_rows") >= 2)
    # A source row that is its key's only one replaces each target row of
    # that key; one that matches no target row is inserted once.
    copies = (F.when(~keyed, 1)
              .when(F.col("_new") == 0, F.when((F.col("source_rows") == 0) | conflict, 1).otherwise(0))
              .when(F.col("target_rows") == 0, 1)
              .when(F.col("source_rows") == 1, F.col("target_rows")).otherwise(0)).cast("int")
    merged = rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies))).select(*columns)
    set_aside = (F.col("_new") == 1) & conflict
    conflicts = rows.where(set_aside).select(*columns, "target_rows", "source_rows")
    decided = (rows.withColumn("set_aside", set_aside)
               .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.when(set_aside, 1).otherwise(copies))))
               .select(*columns, "target_rows", "source_rows", "set_aside"))
    return UpsertPlan(merged=merged, conflicts=conflicts, decided=decided)


def keyed_upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """The merged table; raises UpsertConflictError when any target key is
    matched by several source rows (checked first, by a pass of its own)."""
    plan = plan_upsert(target, source, keys)
    ensure_no_conflicts(plan, keys)
    return plan.merged


def ensure_no_conflicts(plan: UpsertPlan, keys: list[str]) -> None:
    sample = plan.conflicts.select(*keys).limit(5).collect()
    if sample:
        shown = ", ".join(str(tuple(r)) for r in sample)
        raise UpsertConflictError(
            f"target keys matched by several source rows, for example {shown}")
