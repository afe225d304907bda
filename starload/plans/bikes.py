"""The bike star schema, computed from landed lines as DataFrames.

``records -> typed fields -> dimension (type-2) -> facts (with bike_sk)``.
These are the pure transformations; :mod:`starload.plans.warehouse` runs the
same steps batch by batch with durable writes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import add_days, timestamp_literal
from starload.operators import facts as facts_op
from starload.operators import scd2
from starload.session import small_table
from starload.sources import landed

# Global order of records: facts and record keys are numbered in it, and
# inside a batch the last record per key wins.
RECORD_ORDER = ["batch_id", "landed_at", "filename", "line_no", "element"]
# Landing batch N is loaded at midnight ending its day: 2026-09-01 + N days.
FEED_ORIGIN = dt.datetime(2026, 9, 1)


@dataclass(frozen=True)
class BatchClock:
    """Load time of a numbered batch: ``origin + batch_id * step_days``."""

    origin: dt.datetime
    step_days: int = 1

    def ts(self, batch_id: Column | str = "batch_id") -> Column:
        b = F.col(batch_id) if isinstance(batch_id, str) else batch_id
        return add_days(timestamp_literal(self.origin), b * F.lit(self.step_days))

    def ts_of(self, batch_id: int) -> dt.datetime:
        return self.origin + dt.timedelta(days=batch_id * self.step_days)


FEED_CLOCK = BatchClock(FEED_ORIGIN)


@dataclass(frozen=True)
class DailyRuns:
    """Start times of a job that runs at the same times every day. Runs are numbered from 1, like batches."""

    first_day: dt.date
    times: tuple[dt.time, ...]

    def _seconds(self) -> list[int]:
        return [t.hour * 3600 + t.minute * 60 + t.second for t in sorted(self.times)]

    def ts(self, run: Column | str = "batch_id") -> Column:
        n = (F.col(run) if isinstance(run, str) else run) - 1
        of_day = F.element_at(F.lit(self._seconds()), (n % len(self.times) + 1).cast("int"))
        day = F.floor(n / len(self.times)).cast("int")
        midnight = timestamp_literal(dt.datetime.combine(self.first_day, dt.time()))
        return midnight + F.make_dt_interval(day, F.lit(0), F.lit(0), of_day.cast("decimal(18,6)"))

    def ts_of(self, run: int) -> dt.datetime:
        day, of_day = divmod(run - 1, len(self.times))
        return dt.datetime.combine(self.first_day, dt.time()) + dt.timedelta(days=day, seconds=self._seconds()[of_day])

    def next_after(self, moment: Column) -> Column:
        """The number of the first run that starts after ``moment``."""
        day = F.datediff(moment, F.lit(self.first_day))
        of_day = F.hour(moment) * 3600 + F.minute(moment) * 60 + F.second(moment)
        started = F.size(F.filter(F.lit(self._seconds()), lambda t: t <= of_day))
        return F.greatest(day.cast("long") * len(self.times) + started + 1, F.lit(1))


@dataclass(frozen=True)
class LoadTimes:
    """Batches that are numbered by their own load time, in microseconds since 1970."""

    def ts(self, batch_id: Column | str = "batch_id") -> Column:
        b = F.col(batch_id) if isinstance(batch_id, str) else batch_id
        return timestamp_literal(dt.datetime(1970, 1, 1)) + F.make_dt_interval(secs=(b / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))

    def ts_of(self, batch_id: int) -> dt.datetime:
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=batch_id)

    @staticmethod
    def number(moment: Column) -> Column:
        """The batch that is loaded at ``moment``."""
        return F.unix_micros(moment.cast("timestamp"))


class RunStarts:
    """Load times that are the actual starts of runs, one run per batch.

    A run's start is written down before anything else that it does. When the run is repeated, it keeps this time.
    """

    SCHEMA = "batch_id bigint, started_at timestamp_ntz"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        small_table(spark, [], self.SCHEMA).write.mode("append").parquet(path)
        self.times = dict(map(tuple, spark.read.schema(self.SCHEMA).parquet(path).collect()))  # one small row per run

    def start(self, batch_id: int) -> dt.datetime:
        """The start of the batch's run: now, or that of its first attempt. Later runs start later, whatever the system's clock does."""
        if batch_id not in self.times:
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            now = max([now, *[t + dt.timedelta(microseconds=1) for t in self.times.values()]])
            small_table(self.spark, [(batch_id, now)], self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
            self.times[batch_id] = now
        return self.times[batch_id]

    def ts(self, batch_id: Column | str = "batch_id") -> Column:
        b = F.col(batch_id) if isinstance(batch_id, str) else batch_id
        known = F.create_map(*[x for batch, at in self.times.items() for x in (F.lit(batch).cast("long"), timestamp_literal(at))])
        return known[b.cast("long")]

    def ts_of(self, batch_id: int) -> dt.datetime:
        return self.times[batch_id]


def typed_records(lines: DataFrame, clock: BatchClock) -> DataFrame:
    """Accepted, de-duplicated records with typed fields and their batch time."""
    return landed.typed_records(lines).withColumn("batch_ts", clock.ts())


def dimension(typed: DataFrame, base: DataFrame | None = None, keys_after: int = 0,
              order: tuple[str, ...] = scd2.BIKE_SPEC.order_by, spec: scd2.Scd2Spec = scd2.BIKE_SPEC,
              earlier: DataFrame | None = None) -> DataFrame:
    """Type-2 bike dimension over all batches of ``typed`` (optionally on top of ``base``); ``order`` is that of a batch's records.

    Versions that ``earlier`` has too keep their keys from there.
    """
    spec = replace(spec, order_by=order)
    return scd2.backfill(typed, spec, "batch_id", "batch_ts", base=base, keys_after=keys_after, earlier=earlier)


def facts(typed: DataFrame, dim: DataFrame, start: int = 0, order: tuple[str, ...] = scd2.BIKE_SPEC.order_by,
          keep: tuple[str, ...] = ()) -> DataFrame:
    """One fact per record, keyed densely in record order, with ``bike_sk`` and the columns to ``keep``."""
    keyed = facts_op.event_facts(typed, ["batch_id", *order], start=start, keep=keep)
    resolved = facts_op.resolve_keys(keyed, dim, key="id", ts="batch_ts")
    return resolved.select(*facts_op.FACT_COLUMNS, *keep)


def star(lines: DataFrame, clock: BatchClock) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed records, dimension, facts) of all landed batches."""
    typed = typed_records(lines, clock)
    dim = dimension(typed)
    return typed, dim, facts(typed, dim)
