"""Jobs over the bike star schema built from landed lines.

Each public function takes ``(spark, folder)`` and reads ``landed_lines``
(and, for comparisons, ``bike_versions``) from that folder. The load jobs run
the durable :class:`~starload.plans.warehouse.Warehouse` under a fresh work
folder; the reports compute the same dimension and facts as DataFrames
(:func:`starload.plans.bikes.star`), so they do not need a warehouse on disk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import timestamp_literal
from starload.operators import audit
from starload.operators import facts as facts_op
from starload.operators import scd2
from starload.operators.calendar import in_calendar
from starload.operators.nearby import others_nearby
from starload.plans import bikes, reports
from starload.plans.bikes import FEED_CLOCK
from starload.plans.landing import landed_lines
from starload.plans.warehouse import LoadInterrupted, Warehouse
from starload.session import materialize, work_dir
from starload.sources import landed
from starload.sources.tables import read_table

# The moment at which bike states are read back by :func:`dim_bike_as_of`.
AS_OF = dt.datetime(2026, 10, 1, 12, 0, 0)
# The batch whose saved dimension :func:`dim_snapshot_at_batch` reads back.
SNAPSHOT_BATCH = 30
# When the job that loads whatever is pending runs.
RUNS = bikes.DailyRuns(dt.date(2026, 9, 1), (dt.time(6), dt.time(13, 30)))
# First day of batch 1; a batch's day is this day + (batch_id - 1).
FEED_FIRST_DAY = dt.date(2026, 9, 1)


def _star(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed records, dimension, facts), both checkpointed."""
    typed = bikes.typed_records(landed_lines(spark, folder), FEED_CLOCK)
    dim = materialize(bikes.dimension(typed))
    return typed, dim, bikes.facts(typed, dim)


def _dimension(spark: SparkSession, folder: str) -> DataFrame:
    return bikes.dimension(bikes.typed_records(landed_lines(spark, folder), FEED_CLOCK))


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder)[2]


def _keyed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Facts without ``bike_sk``, for reports that never read the bike version.

    Each staged record is one fact and keeps its dense ``surrogateId``; skipping the
    dimension build and the version join saves two shuffles over the records.
    """
    typed = bikes.typed_records(landed_lines(spark, folder), FEED_CLOCK)
    keyed = facts_op.event_facts(typed, bikes.RECORD_ORDER)
    return keyed.select(*[c for c in facts_op.FACT_COLUMNS if c != "bike_sk"])


def _events(spark: SparkSession, folder: str) -> DataFrame:
    """Facts without any surrogate key, for reports that only count them."""
    return facts_op.event_rows(bikes.typed_records(landed_lines(spark, folder), FEED_CLOCK))


def _loaded(spark: SparkSession, folder: str, name: str) -> Warehouse:
    wh = Warehouse(work_dir(spark, name), FEED_CLOCK)
    wh.load(landed_lines(spark, folder))
    return wh


# ----- loads ------------------------------------------------------------------------------


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed batch in order (stage, quarantine, snapshots, facts, log); the final dimension."""
    return _loaded(spark, folder, "load").dimension(spark)


def fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """The factless theft facts the incremental load writes, one per accepted record."""
    return _loaded(spark, folder, "facts").facts(spark)


def incremental_load_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Batches 1-29, then batch 30 stopped after its facts, then a restart: the facts written."""
    lines = landed_lines(spark, folder)
    wh = Warehouse(work_dir(spark, "rerun"), FEED_CLOCK)
    wh.load(lines, batches=range(1, SNAPSHOT_BATCH))
    try:
        wh.load(lines, batches=[SNAPSHOT_BATCH], stop_after="facts")
    except LoadInterrupted:
        pass
    wh.load(lines)
    return wh.facts(spark)


def load_pending_on_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Load pending files twice a day, dating bike versions by the run's start; the final dimension.

    A run takes the files that have landed whole since the run before, whatever their batch: the run is their batch here.
    """
    lines = landed.with_arrival(landed_lines(spark, folder))
    wh = Warehouse(work_dir(spark, "runs"), RUNS)
    wh.load(lines.withColumn("batch_id", RUNS.next_after(F.col("arrived_at"))).drop("arrived_at"))
    return wh.dimension(spark)


def dim_track_new_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded bike dimension, restated so that a change of model year or frame colours opens a version too."""
    return _loaded(spark, folder, "attributes").track(spark, "year", "frame_colors").dimension(spark)


def _taken_over(spark: SparkSession, folder: str) -> Warehouse:
    """Repair the old bike dimension and load every landed batch on top of it.

    Old versions that start when the new loads have begun are set aside in the warehouse, with the reason.
    """
    lines = landed_lines(spark, folder)
    old = read_table(spark, folder, "bike_versions")
    in_time = F.col("valid_from") < timestamp_literal(FEED_CLOCK.ts_of(1))
    wh = Warehouse(work_dir(spark, "takeover"), FEED_CLOCK, keys_after=old.agg(F.max("surrogateId")).first()[0] or 0)
    aside = old.filter(~in_time).withColumn("reason", F.lit("starts_after_first_load"))
    aside.write.parquet(wh.path("old_versions_set_aside"))
    wh.take_over(audit.repair_history(old.filter(in_time), scd2.BIKE_SPEC))
    wh.load(lines)
    return wh


def legacy_takeover_load(spark: SparkSession, folder: str) -> DataFrame:
    """The old bike dimension, repaired, with every landed batch loaded on top; all versions, old and new."""
    return _taken_over(spark, folder).dimension(spark)


def legacy_star_takeover(spark: SparkSession, folder: str) -> DataFrame:
    """Old and new theft facts in one table, each tied to its bike's version in the taken-over dimension.

    An old fact gets the version that was active before the first landed batch, else the bike's first one from a landed batch. New facts
    are numbered after the old ones. The facts are kept in the warehouse beside their dimension, and those whose bike has no version
    or whose date has no calendar row are listed there too.
    """
    wh = _taken_over(spark, folder)
    dim, old = wh.dimension(spark), read_table(spark, folder, "theft_events")
    greatest = old.agg(F.max("surrogateId")).first()[0] or 0
    # Versions that were closed before the first landed batch can no longer be meant.
    first = dim.filter(F.col("valid_to") >= timestamp_literal(FEED_CLOCK.ts_of(1))).groupBy("id").agg(
        F.min_by("surrogateId", "valid_from").alias("bike_sk")
    )
    # Facts without a bike get keys of their own, so that they do not all meet in one task.
    key = F.coalesce(F.col("bikeid").cast("string"), F.concat(F.lit("none "), F.col("surrogateId")))
    tied = old.withColumn("id", key).join(first, "id", "left").withColumn("batch_id", F.lit(None).cast("long"))
    new = wh.facts(spark).withColumn("surrogateId", F.col("surrogateId") + greatest)
    tied.select(*facts_op.FACT_COLUMNS).unionByName(new).write.parquet(wh.path("all_facts"))
    facts = spark.read.parquet(wh.path("all_facts"))
    problem = F.when(F.col("bike_sk").isNull(), "no_version").when(~in_calendar(F.col("date")), "outside_calendar")
    facts.withColumn("problem", problem).filter("problem is not null").write.parquet(wh.path("facts_without_parents"))
    return facts


def stage_mark_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded batch: staged records and the processing mark from the load log."""
    wh = _loaded(spark, folder, "marks")
    wh.mark(spark, wh.logged_batches(spark))
    staged = wh.stage(spark).groupBy("batch_id").agg(F.count("*").alias("records"))
    marks = wh.log(spark).select("batch_id", "ingested_at")
    return staged.join(marks, "batch_id").select("batch_id", "records", "ingested_at")


def dim_snapshot_at_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension snapshot the load saved after batch 30."""
    return _loaded(spark, folder, "snapshots").dimension(spark, at_batch=SNAPSHOT_BATCH)


def scd2_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history computed over all batches in one pass, equal to loading them in order."""
    return _dimension(spark, folder).select(*scd2.BIKE_SPEC.columns)


def fact_resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact's bike version: the one valid when its batch was loaded."""
    return _facts(spark, folder).select("surrogateId", "bike_sk")


# ----- dimension reports ------------------------------------------------------------------


def dim_bike_current(spark: SparkSession, folder: str) -> DataFrame:
    """Each bike's active version."""
    return reports.current_versions(_dimension(spark, folder))


def dim_bike_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each bike's version valid at 2026-10-01 12:00:00."""
    return reports.as_of(_dimension(spark, folder), AS_OF)


def bike_version_churn_topk(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 bikes with the most versions."""
    return reports.version_churn(_dimension(spark, folder))


def attribute_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """For each later version, the tracked attributes that changed."""
    return reports.change_log(_dimension(spark, folder))


def legacy_vs_new_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each bike's current state in the old dimension compared with the rebuilt one."""
    old = reports.legacy_current(read_table(spark, folder, "bike_versions"))
    new = reports.current_versions(_dimension(spark, folder))
    return reports.compare_current(old, new)


# ----- fact reports -----------------------------------------------------------------------


def fact_calendar_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Facts dated outside the calendar dimension."""
    f = _keyed_events(spark, folder)
    return f.filter(F.col("date").isNotNull() & ~in_calendar(F.col("date"))).select(
        "surrogateId", "bikeid", "date", "batch_id"
    )


def dim_date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Facts per theft year on, before and after the calendar's range, to choose that range.

    Every staged record becomes exactly one fact, so the counts are taken from the labelled
    records directly, without building the dimension or resolving version keys.
    """
    return reports.date_coverage(_events(spark, folder))


def theft_location_topk(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most named places per label."""
    return reports.place_ranking(_events(spark, folder))


def recovery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes reported stolen and later found."""
    return reports.recoveries(_keyed_events(spark, folder))


def bikes_still_stolen(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes whose latest report is a theft."""
    return reports.still_stolen(_keyed_events(spark, folder))


def stage_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: staged records, facts, keys and versions inserted and closed."""
    typed, dim, facts = _star(spark, folder)
    return reports.stage_reconciliation(typed, facts, dim, FEED_CLOCK)


def monthly_theft_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Stolen and found reports per calendar month, zero-filled."""
    return reports.monthly_trend(_events(spark, folder))


def theft_reports_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Theft facts collapsed into distinct reports with their counts."""
    return reports.distinct_reports(_keyed_events(spark, folder))


def near_repeat_thefts(spark: SparkSession, folder: str) -> DataFrame:
    """Per theft with a known place: how many other bikes were stolen within a kilometre in the week before."""
    place = F.try_variant_get("raw", "$.stolen_coordinates", "array<variant>")
    numeric = F.forall(place, lambda x: F.regexp_like(F.schema_of_variant(x), F.lit("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")))
    number = [F.when((F.size(place) == 2) & numeric, F.try_variant_get(F.get(place, F.lit(i)), "$", "double")) for i in (0, 1)]
    # Only places are taken from the documents, so that their text is not shuffled.
    placed = landed.typed_records(
        landed_lines(spark, folder), added={"latitude": number[0], "longitude": number[1]}, without=scd2.BIKE_SPEC.tracked
    ).withColumn("batch_ts", FEED_CLOCK.ts())
    facts = materialize(facts_op.event_facts(placed, bikes.RECORD_ORDER, keep=("latitude", "longitude")))
    thefts = facts.filter(
        (F.col("fact") == facts_op.STOLEN) & F.col("bikeid").isNotNull() & F.col("date").isNotNull()
        & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
    found = others_nearby(thefts, "surrogateId", "bikeid", "date", "latitude", "longitude", reach_km=1.0, days=7)
    return thefts.select("surrogateId", "bikeid", "date").join(found.withColumnRenamed("key", "surrogateId"), "surrogateId")


def thefts_by_manufacturer_week(spark: SparkSession, folder: str) -> DataFrame:
    """Stolen and found reports per manufacturer, year and week, over the star schema."""
    _, dim, facts = _star(spark, folder)
    return reports.by_manufacturer_week(facts, dim, spark)


def approx_report_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of days from theft to report, per batch."""
    return reports.report_lag_quantiles(_events(spark, folder), FEED_FIRST_DAY)


def approx_top_places(spark: SparkSession, folder: str) -> DataFrame:
    """Places with at least one percent of all theft reports."""
    return reports.frequent_places(_events(spark, folder))
