"""Type-2 slowly changing dimensions as DataFrame functions.

A dimension holds one row per version: surrogate key, natural key, tracked
attributes, the period ``[valid_from, valid_to)``, an active flag and the
fingerprint of (key, tracked attributes). Parquet has no UPDATE, so each
step returns a new DataFrame:

* :func:`initial_load` makes every key of a first batch one active version,
* :func:`compare` matches a batch with the active versions (left join),
* :func:`changed_rows` keeps batch rows whose key exists with another hash,
* :func:`expire` closes the active versions of changed keys,
* :func:`new_versions` makes active versions for changed (and new) keys,
* :func:`apply` does both from one change set,
* :func:`backfill` builds the history of many batches in one pass.

The rules, for every batch: rows with a NULL key stay out; one row per key
survives, the greatest by ``order_by`` (ties by hash); a key whose hash
equals its active version's, or that is absent from the batch, is left
alone; closing and opening use the same ``batch_ts``; closed versions never
change; open versions end at :data:`OPEN_END`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.dates import timestamp_literal
from starload.functions.hashing import fingerprint
from starload.operators.keys import with_dense_key
from starload.session import save

# End of an open version's period, as the warehouse has always written it.
OPEN_END = dt.datetime(9999, 2, 20, 0, 0, 0)


@dataclass(frozen=True)
class Scd2Spec:
    """Names and rules of one type-2 dimension."""

    tracked: tuple[str, ...]
    source_key: str = "id"
    dim_key: str = "id"
    surrogate: str = "surrogateId"
    hash_col: str = "entryHash"
    order_by: tuple[str, ...] = field(default_factory=tuple)
    insert_new: bool = True

    @property
    def columns(self) -> list[str]:
        return [self.surrogate, self.dim_key, *self.tracked, "valid_from", "valid_to", "isActive", self.hash_col]


BIKE_SPEC = Scd2Spec(
    tracked=("description", "frame_model", "manufacturer_name", "serial"),
    order_by=("landed_at", "filename", "line_no", "element"),
)
OWNER_SPEC = Scd2Spec(
    tracked=("name", "postcode"),
    dim_key="userId",
    surrogate="sugId",
    hash_col="userHash",
    order_by=("sugid",),
)


def open_end() -> Column:
    return timestamp_literal(OPEN_END)


def _ts(value: dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else timestamp_literal(value)


def with_hash(batch: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Add the fingerprint of (key, tracked attributes) as ``spec.hash_col``."""
    return batch.withColumn(spec.hash_col, fingerprint(spec.source_key, *spec.tracked))


def latest_per_key(batch: DataFrame, spec: Scd2Spec, group: list[str] | None = None) -> DataFrame:
    """One row per key (and per ``group`` columns): the last by ``order_by``, ties by hash.

    Rows with a NULL key are dropped. The choice is a ``max`` aggregation,
    which combines map-side, so a key carrying a large share of the rows is
    reduced before the shuffle instead of landing in one task.
    """
    group = group or []
    hashed = with_hash(batch, spec).filter(F.col(spec.source_key).isNotNull())
    payload = [*spec.tracked, spec.hash_col]
    # The order comes first and then the hash, so the greatest struct is the last row; each value is carried once.
    order = [F.col(c).alias(f"_order{i}") for i, c in enumerate(spec.order_by)]
    picked = hashed.groupBy(*group, spec.source_key).agg(F.max(F.struct(*order, spec.hash_col, *spec.tracked)).alias("_last"))
    return picked.select(*group, spec.source_key, *[F.col(f"_last.{c}").alias(c) for c in payload])


def _version_rows(latest: DataFrame, spec: Scd2Spec, valid_from: Column) -> DataFrame:
    return latest.select(
        F.col(spec.source_key).alias(spec.dim_key),
        *spec.tracked,
        valid_from.alias("valid_from"),
        open_end().alias("valid_to"),
        F.lit(True).alias("isActive"),
        spec.hash_col,
    )


def _order_by_key(dim_key: str) -> Column:
    return F.col(dim_key).cast("string")


def initial_load(batch: DataFrame, spec: Scd2Spec, batch_ts: dt.datetime | Column) -> DataFrame:
    """First load: each key's latest row becomes one active version, keys dense from 1 in key order."""
    rows = _version_rows(latest_per_key(batch, spec), spec, _ts(batch_ts))
    keyed = with_dense_key(rows, spec.surrogate, [_order_by_key(spec.dim_key)])
    return keyed.select(*spec.columns)


def active(dim: DataFrame, spec: Scd2Spec) -> DataFrame:
    return dim.filter(F.col("isActive"))


def compare(latest: DataFrame, dim: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Each latest batch row with its key's active version: adds ``dim_sk`` and ``dim_hash``."""
    current = active(dim, spec).select(
        F.col(spec.dim_key).alias(spec.source_key),
        F.col(spec.surrogate).alias("dim_sk"),
        F.col(spec.hash_col).alias("dim_hash"),
    )
    return latest.join(current, spec.source_key, "left")


def changed_rows(latest: DataFrame, dim: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Latest batch rows whose key has an active version with another hash (new keys excluded)."""
    matched = compare(latest, dim, spec)
    return matched.filter(F.col(spec.hash_col) != F.col("dim_hash")).drop("dim_sk", "dim_hash")


def expire(dim: DataFrame, changed_keys: DataFrame, spec: Scd2Spec, batch_ts: dt.datetime | Column) -> DataFrame:
    """Close the active versions of ``changed_keys`` at ``batch_ts``; every other row is unchanged."""
    keys = changed_keys.select(F.col(spec.source_key).alias(spec.dim_key)).distinct().withColumn("_changed", F.lit(True))
    marked = dim.join(keys, spec.dim_key, "left")
    closing = F.col("isActive") & F.col("_changed").isNotNull()
    return marked.select(
        *[
            F.when(closing, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "isActive"
            else F.when(closing, _ts(batch_ts)).otherwise(F.col(c)).alias(c) if c == "valid_to"
            else F.col(c)
            for c in spec.columns
        ]
    )


def _max_key(dim: DataFrame, spec: Scd2Spec) -> int:
    value = dim.agg(F.max(spec.surrogate)).first()[0]
    return int(value or 0)


def new_versions(
    latest: DataFrame,
    dim: DataFrame,
    spec: Scd2Spec,
    batch_ts: dt.datetime | Column,
    start: int | None = None,
    matched: DataFrame | None = None,
) -> DataFrame:
    """Active versions for changed keys, and for new keys when ``spec.insert_new``.

    Surrogate keys continue after ``start`` (default: the dimension's maximum)
    in key order.
    """
    matched = matched if matched is not None else compare(latest, dim, spec)
    changed = F.col(spec.hash_col) != F.col("dim_hash")
    wanted = (changed | F.col("dim_hash").isNull()) if spec.insert_new else changed
    rows = _version_rows(matched.filter(wanted), spec, _ts(batch_ts))
    start = _max_key(dim, spec) if start is None else start
    keyed = with_dense_key(rows, spec.surrogate, [_order_by_key(spec.dim_key)], start=start)
    return keyed.select(*spec.columns)


def apply(dim: DataFrame, batch: DataFrame, spec: Scd2Spec, batch_ts: dt.datetime | Column) -> DataFrame:
    """Apply one batch: expire changed versions and add the new ones, from one change set."""
    latest = latest_per_key(batch, spec)
    matched = compare(latest, dim, spec)
    changed_keys = matched.filter(F.col(spec.hash_col) != F.col("dim_hash")).select(spec.source_key)
    expired = expire(dim, changed_keys, spec, batch_ts)
    added = new_versions(latest, dim, spec, batch_ts, matched=matched)
    return expired.unionByName(added)


def backfill(
    batches: DataFrame,
    spec: Scd2Spec,
    batch_col: str,
    ts_col: str,
    base: DataFrame | None = None,
    keys_after: int = 0,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """History of many batches at once, equal to applying them one by one in ``batch_col`` order.

    ``batches`` holds the rows of all batches with their batch number and
    batch time. ``base`` is an existing dimension whose versions all start
    before the first batch. Per key, the latest row of each batch is kept
    when its hash differs from the previous kept one (``lag``); each kept row
    ends where the next begins (``lead``). A key has at most one row per
    batch in the window, so no group grows with the data volume. New surrogate
    keys are greater than ``keys_after`` and than those of ``base``.

    ``earlier`` is another history of the same batches, such as one with fewer tracked attributes. A version whose
    key and start it has too keeps the surrogate key from there, and new surrogate keys follow its greatest.
    """
    latest = latest_per_key(batches, spec, group=[batch_col, ts_col])
    key = spec.dim_key
    rows = latest.select(
        F.col(spec.source_key).alias(key), *spec.tracked, spec.hash_col,
        F.col(batch_col).cast("long").alias("_batch"), F.col(ts_col).alias("valid_from"),
        F.lit(None).cast("long").alias(spec.surrogate),
    )
    start = keys_after
    if base is not None:
        start = max(start, _max_key(base, spec))
        base_active = active(base, spec).select(
            key, *spec.tracked, spec.hash_col, F.lit(None).cast("long").alias("_batch"), "valid_from", spec.surrogate
        )
        if not spec.insert_new:
            rows = rows.join(base_active.select(key), key, "left_semi")
        rows = rows.unionByName(base_active)
    elif not spec.insert_new:
        raise ValueError("insert_new=False needs a base dimension")
    # Base rows (NULL batch) sort first within each key.
    by_key = Window.partitionBy(key).orderBy(F.col("_batch").asc_nulls_first())
    kept = rows.withColumn("_prev", F.lag(spec.hash_col).over(by_key)).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col(spec.hash_col))
    )
    ended = kept.withColumn("_next", F.lead("valid_from").over(by_key))
    periods = ended.withColumns({
        "valid_to": F.coalesce(F.col("_next"), open_end()),
        "isActive": F.col("_next").isNull(),
    })
    opened = periods.filter(F.col("_batch").isNotNull()).drop(spec.surrogate)
    kept_keys = None
    if earlier is not None:
        start = max(start, _max_key(earlier, spec))
        matched = save(opened.join(earlier.select(key, "valid_from", spec.surrogate), [key, "valid_from"], "left"))
        kept_keys = matched.filter(F.col(spec.surrogate).isNotNull()).select(*spec.columns)
        opened = matched.filter(F.col(spec.surrogate).isNull()).drop(spec.surrogate)
    added = with_dense_key(opened, spec.surrogate, [F.col("_batch"), _order_by_key(key)], start=start).select(*spec.columns)
    if kept_keys is not None:
        added = kept_keys.unionByName(added)
    if base is None:
        return added
    carried = periods.filter(F.col("_batch").isNull()).select(*spec.columns)
    closed_before = base.filter(~F.col("isActive")).select(*spec.columns)
    return closed_before.unionByName(carried).unionByName(added)


def snapshots_at(dim: DataFrame, spec: Scd2Spec, points: list[tuple[object, dt.datetime]], tag_col: str,
                 tag_type: str) -> DataFrame:
    """The dimension as it stood at each of ``points`` (tag, time), tagged with ``tag_col``.

    A version belongs to the snapshot at time t when it began at or before
    t; it is still open there when it ended later. Each version is repeated
    only for the points it belongs to, by exploding the (short) list of
    points in place, so no version meets any other row in a join.
    """
    listed = F.array(*[
        F.struct(F.lit(tag).cast(tag_type).alias("tag"), timestamp_literal(ts).alias("ts")) for tag, ts in points
    ])
    rows = dim.withColumn("_p", F.explode(F.filter(listed, lambda p: p["ts"] >= F.col("valid_from"))))
    at = F.col("_p.ts")
    still_open = F.col("valid_to") > at
    return rows.select(
        *[
            F.when(still_open, open_end()).otherwise(F.col(c)).alias(c) if c == "valid_to"
            else (F.col(c) | still_open).alias(c) if c == "isActive"
            else F.col(c)
            for c in spec.columns
        ],
        F.col("_p.tag").alias(tag_col),
    )


def changes_by_batch(dim: DataFrame, spec: Scd2Spec, times: DataFrame, known: int = 0) -> DataFrame:
    """The versions that each batch opened or closed, as they stood after it, tagged with ``batch_id``.

    ``times`` has one row per batch: batch_id and batch_ts. Versions with surrogate keys up to ``known`` were opened before.
    """
    opened = F.when(F.col(spec.surrogate) > known, F.struct(F.col("valid_from").alias("at"), F.lit(True).alias("open")))
    closed = F.when(~F.col("isActive"), F.struct(F.col("valid_to").alias("at"), F.lit(False).alias("open")))
    changes = dim.withColumn("_change", F.explode(F.array_compact(F.array(opened, closed))))
    states = changes.withColumns({
        "isActive": F.col("_change.open"), "valid_to": F.when(F.col("_change.open"), open_end()).otherwise(F.col("valid_to")),
    })
    return states.join(F.broadcast(times), F.col("_change.at") == F.col("batch_ts")).select(*spec.columns, "batch_id")


def latest_states(changes: DataFrame, spec: Scd2Spec) -> DataFrame:
    """One row per version from rows of :func:`changes_by_batch`: as it was closed, or else as it was opened."""
    is_closed = F.col("isActive").eqNullSafe(F.lit(False))
    closed = changes.filter(is_closed)
    still_open = changes.filter(~is_closed).join(closed.select(spec.surrogate), spec.surrogate, "left_anti")
    return still_open.select(*changes.columns).unionByName(closed)
