"""Integrity audits for tables whose constraints Parquet does not enforce.

NOT NULL, primary keys, unique keys, foreign keys and type-2 period rules are
declared by the warehouse schema but not enforced by the storage; these
functions report violations as DataFrames so a load can continue and the
faults can be fixed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.hashing import fingerprint
from starload.operators.scd2 import Scd2Spec, open_end


def null_counts(df: DataFrame, table_name: str, required: set[str] | frozenset[str] = frozenset()) -> DataFrame:
    """One row per column: table_name, column_name, nulls, required, violated.

    All counts come from one aggregation pass over the table.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = counts.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls"), F.lit(c in required).alias("required"))
            for c in df.columns
        ])).alias("r")
    ).select("r.*")
    return stacked.select(
        F.lit(table_name).alias("table_name"), "column_name", "nulls", "required",
        (F.col("required") & (F.col("nulls") > 0)).alias("violated"),
    )


def duplicate_keys(df: DataFrame, key: str, check_name: str, where: Column | None = None) -> DataFrame:
    """Key values occurring more than once (NULLs not checked): check_name, value, occurrences."""
    rows = df if where is None else df.filter(where)
    return (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key).agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(check_name).alias("check_name"), F.col(key).cast("string").alias("value"), "occurrences")
    )


def missing_parents(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: Column) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (an anti-join)."""
    keyed = child.withColumn("_fk", child_key).filter(F.col("_fk").isNotNull())
    parents = parent.select(parent_key.alias("_fk")).filter(F.col("_fk").isNotNull())
    return keyed.join(parents, "_fk", "left_anti").drop("_fk")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def period_problems(dim: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Broken type-2 history: id, surrogate key and problem.

    Per key, versions ordered by (valid_from, surrogate key): 'overlap' when a
    version ends after the next one starts, 'gap' when it ends before;
    'inactive_open' and 'active_closed' for a flag that disagrees with the
    end; 'multiple_active' and 'no_active' per key (surrogate key NULL).
    """
    key, sk = spec.dim_key, spec.surrogate
    rows = dim.filter(F.col(key).isNotNull())
    ordered = Window.partitionBy(key).orderBy("valid_from", sk)
    with_next = rows.withColumn("_next_from", F.lead("valid_from").over(ordered))
    ends = open_end()
    per_row = with_next.select(
        key, sk,
        F.explode(F.array(
            F.when(F.col("valid_to") > F.col("_next_from"), F.lit("overlap")),
            F.when(F.col("valid_to") < F.col("_next_from"), F.lit("gap")),
            F.when(~F.col("isActive") & (F.col("valid_to") == ends), F.lit("inactive_open")),
            F.when(F.col("isActive") & (F.col("valid_to") != ends), F.lit("active_closed")),
        )).alias("problem"),
    ).filter(F.col("problem").isNotNull())
    per_key = (
        rows.groupBy(key).agg(F.count_if(F.col("isActive")).alias("_active"))
        .select(
            key, F.lit(None).cast("long").alias(sk),
            F.when(F.col("_active") > 1, F.lit("multiple_active"))
            .when(F.col("_active") == 0, F.lit("no_active")).alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
    )
    return per_row.unionByName(per_key)


def repair_history(dim: DataFrame, spec: Scd2Spec) -> DataFrame:
    """A clean history from messy versions.

    Rows with a NULL key are dropped; per key, ordered by (valid_from,
    surrogate key), a version equal to the previous kept one in every tracked
    attribute (NULL equal to NULL) is dropped. Kept versions end where the
    next begins; the last is the only active one. Fingerprints are recomputed.
    """
    key, sk = spec.dim_key, spec.surrogate
    ordered = Window.partitionBy(key).orderBy("valid_from", sk)
    rows = dim.filter(F.col(key).isNotNull()).withColumn(
        "_state", F.struct(*[F.col(c) for c in spec.tracked])
    )
    # Struct equality with eqNullSafe treats NULL fields as equal.
    prev = F.lag("_state").over(ordered)
    kept = rows.withColumn("_same", F.coalesce(prev.eqNullSafe(F.col("_state")), F.lit(False))).filter(~F.col("_same"))
    nxt = F.lead("valid_from").over(ordered)
    fixed = kept.withColumn("_next", nxt).withColumns({
        "valid_to": F.coalesce(F.col("_next"), open_end()),
        "isActive": F.col("_next").isNull(),
        spec.hash_col: fingerprint(key, *spec.tracked),
    })
    return fixed.select(*spec.columns)
