"""The incremental bike load with durable, re-runnable writes.

Layout under the warehouse root (plain Parquet, one writer at a time)::

    stage/batch_id=N/source=S/       accepted records as raw documents with lineage
    quarantine/batch_id=N/source=S/  bad lines of rejected files, with their reason
    dim/batch_id=N/run=R/            the bike versions that batch N opened or closed, as they stood after it
    facts/batch_id=N/run=R/          the batch's factless theft facts
    violations/run=R/                what the run's tables broke of the schema's constraints
    load_log/                        one row per applied batch and run (its processing mark)

The snapshot of the dimension after a batch is what that batch and those before it wrote, the latest state of each
version. So a version is written twice at most, however many batches follow.

For each run of pending batches the steps are: stage and quarantine, the
dimension snapshots, the facts, a check of both tables against the schema's constraints,
and only then the load-log rows. A run that breaks a constraint is held back whole. Readers see
what the log names, so a run stopped half-way leaves nothing visible;
rerunning it replaces the same partitions and reuses the batch times,
giving the same rows and keys as an uninterrupted load. Several pending
batches are applied in one pass (:func:`starload.operators.scd2.backfill` on
top of an earlier snapshot), which equals applying them one by one.

A file may arrive after its batch was applied. :meth:`Warehouse.apply_pending`
then restates that batch and all later ones under a new run, which takes the
place of the old one once it is logged.

:meth:`Warehouse.track` adds attributes to those that open a new bike version. It restates all
batches in the same way, so that readers change to the new dimension and its facts together.

Spark's Parquet tables have no UPDATE: the processing mark of a staged row
is not written into the stage but read from the load log, which only grows.
A batch with no accepted record, or no bad line, still writes a row of nulls
to its partition, so that a rerun always replaces what was there and the
batch is known to have been staged; readers skip these rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import audit, calendar
from starload.operators import facts as facts_op
from starload.operators import scd2
from starload.plans import bikes
from starload.session import path_exists, save, small_table
from starload.sources import landed



@dataclass(frozen=True)
class Feed:
    """A kind of input: the columns that tell where a record came from, and the order of a batch's records.

    ``lineage`` and ``rejected`` are the column definitions of staged records and of the quarantine, ``staged`` the columns that readers
    of the stage see, and ``kept`` those that facts keep.
    """

    lineage: str
    order: tuple[str, ...]
    rejected: str
    staged: tuple[str, ...]
    kept: tuple[str, ...] = ()

    def tables(self, tracked: tuple[str, ...] = scd2.BIKE_SPEC.tracked) -> dict[str, tuple[str, str]]:
        """Per table: its columns and the one that is never null in a real row. ``tracked`` are the dimension's attributes."""
        stage = f"raw variant, {self.lineage}, copied_at timestamp_ntz, ingested_at timestamp_ntz, url string, batch_id bigint, source string"
        known = dict(column.split() for column in f"{self.lineage}, url string".split(", "))
        kept = "".join(f"{name} {known[name]}, " for name in self.kept)
        attributes = "".join(f"{name} string, " for name in tracked)
        return {
            "stage": (stage, self.lineage.split()[0]),
            "quarantine": (f"{self.rejected}, batch_id bigint, source string", self.rejected.split()[0]),
            "dim": (f"surrogateId bigint, id string, {attributes}{PERIOD_SCHEMA}", "surrogateId"),
            "facts": (f"surrogateId bigint, bikeid bigint, date date, fact string, location string, bike_sk bigint, {kept}batch_id bigint, run bigint", "surrogateId"),
        }


PERIOD_SCHEMA = "valid_from timestamp_ntz, valid_to timestamp_ntz, isActive boolean, entryHash string, batch_id bigint, run bigint"
STAGE_COLUMNS = ["raw", "filename", "copied_at", "ingested_at", "url", "batch_id", "line_no", "element"]
LINES = Feed(
    lineage="filename string, line_no int, element int, landed_at timestamp_ntz",
    order=scd2.BIKE_SPEC.order_by,
    rejected="filename string, line_no int, reason string, line string",
    staged=tuple(STAGE_COLUMNS),
)
LOG_SCHEMA = (
    "batch_id bigint, batch_ts timestamp_ntz, ingested_at timestamp_ntz, records bigint, max_fact_sk bigint, "
    "run bigint, sources bigint"
)
QUARANTINE_COLUMNS = ["filename", "line_no", "batch_id", "reason", "line"]
# Columns of the dimension that are never null.
REQUIRED = ["valid_from", "valid_to", "isActive", "entryHash"]
# Stage sub-partition written by batch loads; a stream writes one per micro-batch.
BATCH_SOURCE = "load"


class LoadInterrupted(RuntimeError):
    """Raised when a load is told to stop after a given step (used to rehearse recovery)."""


class BatchOrderError(ValueError):
    """A pending batch is not later than the last logged one."""


class ConstraintError(ValueError):
    """A run's tables break the schema's constraints; ``checks`` names those that failed."""

    def __init__(self, run: int, checks: list[str]):
        super().__init__(f"run {run} is held back: {', '.join(checks)}")
        self.checks = checks


@dataclass
class Warehouse:
    """Paths of one warehouse, the clock that dates its batches, the greatest key that new bike versions may not use, its kind of input, and its bike dimension."""

    root: str
    clock: bikes.BatchClock | bikes.DailyRuns | bikes.LoadTimes | bikes.RunStarts
    keys_after: int = 0
    feed: Feed = LINES
    spec: scd2.Scd2Spec = scd2.BIKE_SPEC

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _exists(self, spark: SparkSession, table: str) -> bool:
        return path_exists(spark, self.path(table))

    # ----- readers ----------------------------------------------------------------------

    def log(self, spark: SparkSession) -> DataFrame:
        """The load log: per applied batch its latest run (a few bytes each)."""
        if not self._exists(spark, "load_log"):
            return small_table(spark, [], LOG_SCHEMA)
        rows = spark.read.schema(LOG_SCHEMA).parquet(self.path("load_log"))
        return rows.groupBy("batch_id").agg(F.max_by(F.struct(*rows.columns), "run").alias("r")).select("r.*")

    def logged_batches(self, spark: SparkSession) -> set[int]:
        return {r[0] for r in self.log(spark).select("batch_id").collect()}

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """All rows of a batch-partitioned table, those of unlogged and replaced runs included."""
        schema, never_null = self.feed.tables(self.spec.tracked)[table]
        if not self._exists(spark, table):
            return small_table(spark, [], schema)
        return spark.read.schema(schema).parquet(self.path(table)).filter(F.col(never_null).isNotNull())

    def _logged_only(self, spark: SparkSession, table: str) -> DataFrame:
        # The log has one small row per batch, so broadcasting it is safe.
        done = F.broadcast(self.log(spark).select("batch_id", "run"))
        return self.read(spark, table).join(done, ["batch_id", "run"], "left_semi")

    def stage(self, spark: SparkSession) -> DataFrame:
        """Staged rows; ``ingested_at`` is the load-log mark of their batch (NULL while pending)."""
        rows = self.read(spark, "stage").drop("ingested_at")
        marks = F.broadcast(self.log(spark).select("batch_id", "ingested_at"))
        return rows.join(marks, "batch_id", "left").select(*self.feed.staged)

    def pending(self, spark: SparkSession) -> DataFrame:
        """Staged rows of batches not yet marked as processed."""
        rows = self.read(spark, "stage")
        done = F.broadcast(self.log(spark).select("batch_id"))
        return rows.join(done, "batch_id", "left_anti").select(*self.feed.staged)

    def facts(self, spark: SparkSession) -> DataFrame:
        return self._logged_only(spark, "facts").select(*facts_op.FACT_COLUMNS, *self.feed.kept)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """What was rejected, with the reason."""
        rows = self.read(spark, "quarantine")
        return rows.select(*QUARANTINE_COLUMNS) if self.feed is LINES else rows.drop("batch_id", "source")

    def violations(self, spark: SparkSession) -> DataFrame:
        """Broken constraints of all runs that were held back: table_name, column_name, check_name, key, run."""
        return spark.read.schema(f"{VIOLATION_SCHEMA}, run bigint").parquet(self.path("violations"))

    def dimension(self, spark: SparkSession, at_batch: int | None = None) -> DataFrame | None:
        """The dimension snapshot of the last logged batch (at or before ``at_batch``)."""
        rows = [r for r in self.log(spark).collect() if at_batch is None or r["batch_id"] <= at_batch]
        return self._snapshot(spark, rows)

    def _snapshot(self, spark: SparkSession, applied: list) -> DataFrame | None:
        """The dimension after the last of some batches; ``applied`` has each batch up to that one with its run."""
        if not applied:
            return None
        runs = small_table(spark, [(r["batch_id"], r["run"]) for r in applied], "batch_id bigint, run bigint")
        changes = self.read(spark, "dim").join(F.broadcast(runs), ["batch_id", "run"], "left_semi")  # one row per batch
        snap = scd2.latest_states(changes, self.spec)
        if self.spec.tracked != scd2.BIKE_SPEC.tracked:
            # Versions that were taken over lack the added attributes.
            full = scd2.with_hash(snap, replace(self.spec, hash_col="_hash"))
            snap = full.withColumn("entryHash", F.when(F.col("entryHash").isNotNull(), F.col("_hash")))
        return snap.select(*self.spec.columns)

    # ----- writers ----------------------------------------------------------------------

    def initialize(self, spark: SparkSession) -> None:
        """Create the calendar table and an empty load log; safe to run again.

        The calendar (``dim_date``) is rewritten whole; an existing load log is
        kept, so initialising a loaded warehouse changes none of its batches.
        """
        calendar.date_dimension(spark).write.mode("overwrite").parquet(self.path("dim_date"))
        if not self._exists(spark, "load_log"):
            small_table(spark, [], LOG_SCHEMA).write.mode("overwrite").parquet(self.path("load_log"))

    def calendar_table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("dim_date"))

    def _replace(self, rows: DataFrame, table: str, batches: DataFrame, by: str, value: str | int) -> None:
        """Replace what ``batches`` (batch_id) hold under ``by=value``, also where there are no rows now."""
        marked = rows.unionByName(batches.select("batch_id"), allowMissingColumns=True).withColumn(by, F.lit(value))
        # A batch's rows meet in few tasks, hence few files; large batches are split.
        (marked.hint("rebalance", F.col("batch_id")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "zstd").partitionBy("batch_id", by).parquet(self.path(table)))

    def _staged(self, accepted: DataFrame) -> DataFrame:
        """Stage rows of the records that accepted lines hold."""
        return landed.explode_records(accepted).select(
            "raw", "filename", self.clock.ts("batch_id").alias("copied_at"),
            F.lit(None).cast("timestamp_ntz").alias("ingested_at"), "url", "batch_id", "line_no", "element", "landed_at",
        )

    def stage_files(self, classified: DataFrame, rejected: list[str], batches: DataFrame, source: str) -> None:
        """Stage the records of classified lines of a few files and quarantine the bad lines of those that are ``rejected``.

        Rows go to ``stage/batch_id=N/source=S`` and ``quarantine/...``
        likewise; writing the same ``source`` again replaces what it wrote,
        so a retried write never duplicates rows. The physical stage also
        keeps ``landed_at``, which orders records inside a batch.
        """
        is_rejected = F.col("filename").isin(rejected)
        staged = self._staged(landed.valid_lines(classified.filter(~is_rejected)))
        self.stage_records(staged, landed.quarantine(classified.filter(is_rejected)), batches, source)

    def stage_records(self, staged: DataFrame, rejected: DataFrame, batches: DataFrame, source: str) -> None:
        """Write staged records and rejected input of ``batches``, replacing what ``source`` wrote for them before."""
        def write(part: tuple[DataFrame, str]) -> None:
            self._replace(*part, batches, "source", source)

        # Neither write waits for the other. They belong to the caller's jobs, so both end when a stream is stopped.
        with ThreadPoolExecutor(2) as pool:
            list(pool.map(inheritable_thread_target(staged.sparkSession)(write), [(staged, "stage"), (rejected, "quarantine")]))

    def stage_batches(self, lines: DataFrame, batch_ids: Iterable[int] | None = None) -> None:
        """Stage accepted records and quarantine bad lines of the given (default: all) batches.

        Copies of a landed file count once.
        """
        ours = F.lit(True) if batch_ids is None else F.col("batch_id").isin(list(batch_ids))
        lines = lines.filter(ours)
        batches = lines.select("batch_id").distinct()
        bad = landed.quarantine(landed.classify_lines(lines))
        self._replace(landed.distinct_lines(bad), "quarantine", batches, "source", BATCH_SOURCE)
        # Documents are shuffled once, to their batch: rejected files are left out by name before.
        written = self.read(lines.sparkSession, "quarantine").filter(ours & (F.col("source") == BATCH_SOURCE))
        good = landed.classify_lines(landed.without_copies(lines.join(written.select("filename").distinct(), "filename", "left_anti")))
        self._replace(self._staged(landed.valid_lines(good)), "stage", batches, "source", BATCH_SOURCE)

    def mark(self, spark: SparkSession, batch_ids: Iterable[int]) -> None:
        """Append a processing mark for each batch not yet marked; earlier marks never change."""
        done = self.logged_batches(spark)
        self._log_run(spark, sorted(b for b in batch_ids if b not in done), self._next_run(spark))

    def _next_run(self, spark: SparkSession) -> int:
        return int(self.log(spark).agg(F.max("run")).first()[0] or 0) + 1

    def _log_run(self, spark: SparkSession, batch_ids: list[int], run: int) -> None:
        """Log ``batch_ids`` as applied by ``run``, with the facts it wrote and the sources staged so far."""
        if not batch_ids:
            return
        written = self.read(spark, "facts").filter((F.col("run") == run) & F.col("batch_id").isin(batch_ids))
        totals = {r[0]: r[1:] for r in written.groupBy("batch_id").agg(F.count("*"), F.max("surrogateId")).collect()}
        sources = self.staged_sources(spark)
        rows = []
        for b in batch_ids:
            at = self.clock.ts_of(b)
            rows.append((b, at, at, *totals.get(b, (0, None)), run, sources.get(b, 0)))
        small_table(spark, rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("load_log"))

    # ----- the load ---------------------------------------------------------------------

    def load(self, lines: DataFrame, batches: Iterable[int] | None = None, stop_after: str | None = None) -> list[int]:
        """Stage and apply every pending batch of ``lines`` (or only ``batches``) in batch order.

        Returns the batches logged; a pending batch that is not later than the last logged one is refused.
        ``stop_after`` in {'stage', 'dim', 'facts'} raises :class:`LoadInterrupted` after that write, before the
        log, as a crash there would.
        """
        spark = lines.sparkSession
        done = self.logged_batches(spark)
        wanted = None if batches is None else set(batches)
        # One small row per batch.
        available = [r[0] for r in lines.select("batch_id").distinct().collect()]
        todo = sorted(b for b in available if b not in done and (wanted is None or b in wanted))
        if not todo:
            return []
        if done and self.clock.ts_of(todo[0]) <= self.clock.ts_of(max(done)):
            raise BatchOrderError(f"batch {todo[0]} is not later than logged batch {max(done)}")
        self.stage_batches(lines, todo)
        if stop_after == "stage":
            raise LoadInterrupted("stopped after staging")
        self._apply(spark, todo, stop_after)
        return todo

    def take_over(self, dim: DataFrame) -> None:
        """Start from an existing bike dimension, kept as the snapshot of a batch 0. The warehouse must be new."""
        spark = dim.sparkSession
        before_all = small_table(spark, [(0,)], "batch_id bigint")
        self._replace(dim.withColumn("batch_id", F.lit(0).cast("long")), "dim", before_all, "run", 1)
        self._log_run(spark, [0], 1)

    def staged_sources(self, spark: SparkSession) -> dict[int, int]:
        """Per staged batch, how many sources wrote to it; read from partition names, batches without records included."""
        if not self._exists(spark, "stage"):
            return {}
        written = spark.read.schema(self.feed.tables()["stage"][0]).parquet(self.path("stage"))
        return dict(sorted(map(tuple, written.groupBy("batch_id").agg(F.count_distinct("source")).collect())))

    def apply_pending(self, spark: SparkSession, ready_before=None, stop_after: str | None = None) -> list[int]:
        """Apply what was staged since the last run, in batch order; return the batches applied.

        Something staged for a batch that is already logged restates that batch and all logged ones after it, however
        late it came. With ``ready_before`` (a datetime) other batches wait until their load time is before it.
        """
        logged = {r["batch_id"]: r["sources"] for r in self.log(spark).collect()}
        staged = self.staged_sources(spark)
        ready = [b for b in staged if b in logged or ready_before is None or self.clock.ts_of(b) < ready_before]
        changed = [b for b in ready if logged.get(b) != staged[b]]
        todo = [b for b in ready if changed and b >= changed[0]]
        if todo:
            self._apply(spark, todo, stop_after)
        return todo

    def track(self, spark: SparkSession, *attributes: str, stop_after: str | None = None) -> Warehouse:
        """Track more text attributes of the staged records, back to the first batch; the warehouse to read and load from now on.

        All logged batches are restated as one run. Versions that the dimension has already keep their keys; a change of
        a new attribute alone opens versions with keys after those. Of a dimension taken over from another loader, the
        new attributes are null. Loads by a warehouse that tracks fewer attributes must have ended before. Tracking the same
        attributes again gives the same rows.
        """
        tracked = tuple(dict.fromkeys([*self.spec.tracked, *attributes]))
        wider = replace(self, spec=replace(self.spec, tracked=tracked))
        staged, logged = self.staged_sources(spark), self.logged_batches(spark)
        if todo := [b for b in staged if b in logged]:
            wider._apply(spark, todo, stop_after, earlier=self.dimension(spark))
        return wider

    def _apply(self, spark, todo: list[int], stop_after: str | None, earlier: DataFrame | None = None) -> None:
        """Apply all of ``todo`` on top of the last logged batch before it. Versions that the dimension ``earlier`` has keep their keys."""
        clock, logged = self.clock, self.log(spark).collect()  # one small row per batch
        run = max([r["run"] for r in logged], default=0) + 1
        before = [r for r in logged if r["batch_id"] < todo[0]]
        batches = small_table(spark, [(b,) for b in todo], "batch_id bigint")
        # Work from the durable stage, not from the raw lines. Raw documents go no further.
        staged = self.read(spark, "stage").filter(F.col("batch_id").isin(todo))
        unused = {"raw", "url", "copied_at", "ingested_at", "source"} - set(self.feed.kept)
        typed = landed.typed_fields(staged, more=self.spec.tracked).drop(*unused)
        typed = save(typed.withColumn("batch_ts", clock.ts()))

        # Closed versions never change, so only the active ones take part.
        base = self._snapshot(spark, before)
        known = 0 if base is None else base.agg(F.max("surrogateId")).first()[0] or 0
        dim = save(bikes.dimension(
            typed, base=None if base is None else scd2.active(base, self.spec), keys_after=max(self.keys_after, known),
            order=self.feed.order, spec=self.spec, earlier=earlier,
        ))
        times = small_table(spark, [(b, clock.ts_of(b)) for b in todo], "batch_id bigint, batch_ts timestamp_ntz")
        self._replace(scd2.changes_by_batch(dim, self.spec, times, known), "dim", batches, "run", run)
        if stop_after == "dim":
            raise LoadInterrupted("stopped after the dimension snapshots")

        start = max([r["max_fact_sk"] or 0 for r in before], default=0)
        self._replace(bikes.facts(typed, dim, start=start, order=self.feed.order, keep=self.feed.kept), "facts", batches, "run", run)
        if stop_after == "facts":
            raise LoadInterrupted("stopped after the facts")
        self._check(spark, [*before, *[{"batch_id": b, "run": run} for b in todo]], todo, run, start)
        self._log_run(spark, todo, run)

    def _check(self, spark: SparkSession, applied: list, todo: list[int], run: int, start: int) -> None:
        """Hold the run back if the tables it wrote break a constraint.

        The last snapshot, of all ``applied`` batches, holds every version, so the earlier ones need no check. ``start`` is the
        greatest key of earlier facts.
        """
        dim = self._snapshot(spark, applied)
        facts = self.read(spark, "facts").filter(F.col("batch_id").isin(todo) & (F.col("run") == run))
        found = broken_constraints(dim, facts, start)
        report = f"{self.path('violations')}/run={run}/attempt={uuid.uuid4().hex}"
        found.write.parquet(report)
        written = spark.read.schema(VIOLATION_SCHEMA).parquet(report)
        if checks := sorted(r[0] for r in written.select("check_name").distinct().collect()):
            raise ConstraintError(run, checks)


VIOLATION_SCHEMA = "table_name string, column_name string, check_name string, key string"


def broken_constraints(dim: DataFrame, facts: DataFrame, start: int = 0) -> DataFrame:
    """Each violation of the star schema's constraints, with its table, column and key.

    ``required``: columns that are never null; ``unique``: surrogate keys, those of facts also being greater than ``start``;
    ``reference``: every bike version that a fact names exists.
    """
    missing = F.explode(F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED])))

    def violation(rows: DataFrame, table: str, column, check: str, key: str) -> DataFrame:
        return rows.select(F.lit(table).alias("table_name"), column.alias("column_name"), F.lit(check).alias("check_name"), F.col(key).cast("string").alias("key"))

    repeated = [
        violation(audit.duplicate_keys(rows, "surrogateId", "unique"), table, F.lit("surrogateId"), "unique", "value")
        for table, rows in (("dim", dim), ("facts", facts))
    ]
    orphans = audit.missing_parents(facts, F.col("bike_sk"), dim, F.col("surrogateId"))
    return audit.union_all([
        violation(dim, "dim", missing, "required", "surrogateId"),
        *repeated,
        violation(facts.filter(F.col("surrogateId") <= start), "facts", F.lit("surrogateId"), "unique", "surrogateId"),
        violation(orphans, "facts", F.lit("bike_sk"), "reference", "surrogateId"),
    ])
