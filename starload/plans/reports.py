"""Reports over the bike star schema, the landed files and the owner extracts.

Every report is a DataFrame function of the tables it reads. Rankings use a
window partitioned by the label they rank within (two labels at most) after
aggregating, so the window sees one row per group, not per fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.json import normalized_text
from starload.operators.calendar import CALENDAR_START, calendar_end, date_dimension, in_calendar
from starload.operators.scd2 import BIKE_SPEC

TRACKED = list(BIKE_SPEC.tracked)


def current_versions(dim: DataFrame) -> DataFrame:
    """Each bike's active version."""
    return dim.filter(F.col("isActive")).select(
        "surrogateId", "id", *TRACKED, "valid_from", "entryHash"
    )


def as_of(dim: DataFrame, moment: dt.datetime) -> DataFrame:
    """Versions valid at ``moment``: valid_from <= moment < valid_to."""
    m = F.to_timestamp_ntz(F.lit(moment.isoformat(sep=" ")))
    return dim.filter((F.col("valid_from") <= m) & (m < F.col("valid_to"))).select("surrogateId", "id", *TRACKED)


def place_ranking(facts: DataFrame, top: int = 10) -> DataFrame:
    """Most named places per fact label: fact, rank, place, reports."""
    placed = facts.withColumn("place", normalized_text(F.col("location"))).filter(
        F.col("place").isNotNull() & (F.col("place") != "")
    )
    counts = placed.groupBy("fact", "place").agg(F.count("*").alias("reports"))
    # Partitioned by label: at most two partitions of distinct places.
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("fact").orderBy(F.desc("reports"), F.asc("place")))
    )
    return ranked.filter(F.col("rank") <= top).select("fact", F.col("rank").cast("int"), "place", "reports")


def recoveries(facts: DataFrame) -> DataFrame:
    """Per bike: its first theft and the first 'found' report after it."""
    keyed = facts.filter(F.col("bikeid").isNotNull())
    first_stolen = keyed.filter(F.col("fact") == "stolen").groupBy("bikeid").agg(
        F.min_by(F.struct("surrogateId", "batch_id"), F.col("surrogateId")).alias("s")
    )
    founds = keyed.filter(F.col("fact") == "found").select(
        "bikeid", F.col("surrogateId").alias("f_sk"), F.col("batch_id").alias("f_batch"), F.col("location").alias("f_loc")
    )
    # A bike reported very often is split over several tasks; each gets a copy of its first theft.
    parts = 16
    founds = founds.withColumn("_part", F.pmod("f_sk", F.lit(parts)))
    first_stolen = first_stolen.withColumn("_part", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")))
    after = founds.join(first_stolen, ["bikeid", "_part"]).filter(F.col("f_sk") > F.col("s.surrogateId"))
    first_found = after.groupBy("bikeid").agg(
        F.min_by(F.struct("f_sk", "f_batch", "f_loc"), F.col("f_sk")).alias("f"), F.first("s").alias("s")
    )
    return first_found.select(
        "bikeid",
        F.col("s.surrogateId").alias("stolen_sk"), F.col("f.f_sk").alias("found_sk"),
        F.col("s.batch_id").alias("stolen_batch"), F.col("f.f_batch").alias("found_batch"),
        F.col("f.f_loc").alias("found_location"),
    )


def still_stolen(facts: DataFrame) -> DataFrame:
    """Bikes whose latest fact is a theft."""
    last = facts.filter(F.col("bikeid").isNotNull()).groupBy("bikeid").agg(
        F.max_by(F.struct("surrogateId", "fact", "date", "location", "batch_id"), F.col("surrogateId")).alias("l")
    )
    return last.filter(F.col("l.fact") == "stolen").select(
        "bikeid", F.col("l.surrogateId").alias("last_sk"), F.col("l.date").alias("date"),
        F.col("l.location").alias("location"), F.col("l.batch_id").alias("batch_id"),
    )


def stage_reconciliation(stage_typed: DataFrame, facts: DataFrame, dim: DataFrame, clock) -> DataFrame:
    """Per batch: staged, facts, null_keys, keys, inserted, closed, active_after.

    Versions of one id never overlap, so the ids with a version valid at a
    batch's time are the versions opened up to then minus those closed: a
    running sum over the per-batch table, with no join of every version to
    every batch.
    """
    staged = stage_typed.groupBy("batch_id").agg(
        F.count("*").alias("staged"),
        F.count_if(F.col("id").isNull()).alias("null_keys"),
        F.count_distinct("id").alias("keys"),
    )
    fact_counts = facts.groupBy("batch_id").agg(F.count("*").alias("facts"))
    # One row per batch; bounded by the number of batches.
    batches = F.broadcast(staged.select("batch_id").withColumn("batch_ts", clock.ts()))
    opened = dim.groupBy(F.col("valid_from").alias("batch_ts")).agg(F.count("*").alias("inserted"))
    ended = dim.groupBy(F.col("valid_to").alias("batch_ts")).agg(F.count("*").alias("closed"))
    per_batch = batches.join(opened, "batch_ts", "left").join(ended, "batch_ts", "left").select(
        "batch_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("inserted", "closed")]
    )
    # The running sum runs over the per-batch table only.
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    per_batch = per_batch.withColumn(
        "active_after", F.sum(F.col("inserted") - F.col("closed")).over(running).cast("long")
    )
    out = staged.join(fact_counts, "batch_id", "left").join(per_batch, "batch_id", "left")
    return out.select(
        "batch_id", "staged", F.coalesce("facts", F.lit(0)).alias("facts"), "null_keys", "keys",
        "inserted", "closed", "active_after",
    )


def hot_keys(typed: DataFrame, top: int = 10) -> DataFrame:
    """Keys with the most records and their share of all records (NULL keys only in the total)."""
    per_key = typed.groupBy("id").agg(F.count("*").alias("records"))
    total = per_key.agg(F.sum("records")).scalar()
    order = [F.desc("records"), F.asc("id")]
    # The window runs over the ten rows the top-k step keeps.
    ranked = per_key.filter(F.col("id").isNotNull()).orderBy(*order).limit(top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int"), "id", "records", (F.col("records") / total).cast("double").alias("share")
    )


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Stolen and found facts per calendar month, zero-filled between the first and last month."""
    dated = facts.filter(in_calendar(F.col("date"))).withColumn("month_start", F.trunc("date", "month"))
    counts = dated.groupBy("month_start").agg(
        F.count_if(F.col("fact") == "stolen").alias("stolen"), F.count_if(F.col("fact") == "found").alias("found")
    )
    bounds = counts.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    months = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month_start")
    )
    filled = months.join(counts, "month_start", "left")
    return filled.select(
        F.year("month_start").cast("smallint").alias("year"), F.month("month_start").cast("smallint").alias("month"),
        F.coalesce("stolen", F.lit(0)).alias("stolen"), F.coalesce("found", F.lit(0)).alias("found"),
    )


def date_coverage(facts: DataFrame) -> DataFrame:
    """Facts per calendar year of their theft date, split by where the date falls against the calendar.

    ``on_calendar`` counts facts dated on a calendar day, ``before_calendar`` and
    ``after_calendar`` those dated outside it. Undated facts are counted under a NULL year.
    One partially aggregated pass; the output has one row per year.
    """
    d = F.col("date")
    start, end = F.lit(CALENDAR_START), F.lit(calendar_end())
    return facts.groupBy(F.year(d).cast("smallint").alias("year")).agg(
        F.count("*").alias("facts"),
        F.count_if(in_calendar(d)).alias("on_calendar"),
        F.count_if(d < start).alias("before_calendar"),
        F.count_if(d > end).alias("after_calendar"),
        F.count_if(d.isNull()).alias("undated"),
    )


def name_variants(typed: DataFrame, col: str = "manufacturer_name") -> DataFrame:
    """Exact names sharing a normalised form with another exact name: norm, variant, records."""
    names = typed.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("variant")).agg(F.count("*").alias("records"))
    names = names.withColumn("norm", normalized_text(F.col("variant")))
    shared = names.groupBy("norm").agg(F.count("*").alias("_n")).filter(F.col("_n") > 1).select("norm")
    return names.join(shared, "norm", "left_semi").select("norm", "variant", "records")


def legacy_current(old_dim: DataFrame) -> DataFrame:
    """Old dimension's current row per id: latest active row, else latest row."""
    order = F.struct(F.col("isActive").cast("int"), F.col("valid_from"), F.col("surrogateId"))
    return old_dim.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct(*TRACKED), order).alias("o")
    ).select("id", *[F.col(f"o.{c}").alias(c) for c in TRACKED])


def compare_current(old_current: DataFrame, new_current: DataFrame) -> DataFrame:
    """Per id in either side: only_old, only_new, same or different."""
    o = old_current.select("id", F.struct(*TRACKED).alias("old"))
    n = new_current.select("id", F.struct(*TRACKED).alias("new"))
    both = o.join(n, "id", "full")
    status = (
        F.when(F.col("new").isNull(), F.lit("only_old"))
        .when(F.col("old").isNull(), F.lit("only_new"))
        .when(F.col("old").eqNullSafe(F.col("new")), F.lit("same"))
        .otherwise(F.lit("different"))
    )
    return both.select("id", status.alias("status"))


def distinct_reports(facts: DataFrame) -> DataFrame:
    """Distinct (bikeid, date, fact, location) with their count and first surrogate key."""
    return facts.filter(F.col("bikeid").isNotNull()).groupBy("bikeid", "date", "fact", "location").agg(
        F.count("*").alias("reports"), F.min("surrogateId").alias("first_sk")
    )


def by_manufacturer_week(facts: DataFrame, dim: DataFrame, spark) -> DataFrame:
    """Facts per manufacturer, ISO year-week and label, through both dimensions."""
    cal = date_dimension(spark).select("MY_DATE", "YEAR", "WEEK_OF_YEAR")
    versions = dim.select(F.col("surrogateId").alias("bike_sk"), "manufacturer_name")
    joined = (
        facts.filter(F.col("bike_sk").isNotNull() & F.col("date").isNotNull())
        # Counted before the join, so a bike reported very often brings one row per day and label.
        .groupBy("bike_sk", "date", "fact").agg(F.count("*").alias("n"))
        .join(versions, "bike_sk")
        # The calendar has a fixed 10,000 rows.
        .join(F.broadcast(cal), F.col("date") == F.col("MY_DATE"))
    )
    return joined.groupBy("manufacturer_name", "YEAR", "WEEK_OF_YEAR", "fact").agg(F.sum("n").alias("reports"))


def version_churn(dim: DataFrame, top: int = 20) -> DataFrame:
    """Ids with the most versions: rank, id, versions, first_from, last_from."""
    per_id = dim.groupBy("id").agg(
        F.count("*").alias("versions"), F.min("valid_from").alias("first_from"), F.max("valid_from").alias("last_from")
    )
    order = [F.desc("versions"), F.asc("id")]
    topk = per_id.orderBy(*order).limit(top)
    return topk.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "id", "versions", "first_from", "last_from"
    )


def change_log(dim: DataFrame) -> DataFrame:
    """For each version after an id's first: which tracked attributes changed."""
    w = Window.partitionBy("id").orderBy("valid_from")
    prev = dim.select("surrogateId", "id", "valid_from", *TRACKED, *[F.lag(c).over(w).alias(f"_p_{c}") for c in TRACKED],
                      F.lag("surrogateId").over(w).alias("_prev_sk"))
    names = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in TRACKED])
    return prev.filter(F.col("_prev_sk").isNotNull()).select(
        "surrogateId", "id", F.col("valid_from").alias("changed_at"),
        F.filter(names, lambda x: x.isNotNull()).alias("changed"),
    )


def late_files(lines: DataFrame, clock) -> DataFrame:
    """Files landed at or after the end of their batch's day, with whole hours late."""
    files = lines.groupBy("filename").agg(F.min("landed_at").alias("landed_at"), F.min("batch_id").alias("batch_id"))
    files = files.withColumn("batch_ts", clock.ts())
    late = files.filter(F.col("landed_at") >= F.col("batch_ts"))
    seconds = F.unix_micros(F.col("landed_at").cast("timestamp")) - F.unix_micros(F.col("batch_ts").cast("timestamp"))
    return late.select("filename", "batch_id", "landed_at", F.floor(seconds / F.lit(3600 * 1000000)).cast("long").alias("hours_late"))


def repeated_landings(lines: DataFrame) -> DataFrame:
    """Files with a line landed more than once: copies and extra rows."""
    per_line = lines.groupBy("filename", "line_no").agg(F.count("*").alias("n"), F.min("batch_id").alias("batch_id"))
    per_file = per_line.groupBy("filename").agg(
        F.min("batch_id").alias("batch_id"), F.max("n").alias("copies"), (F.sum("n") - F.count("*")).alias("extra_rows")
    )
    return per_file.filter(F.col("copies") > 1)


def report_lag_quantiles(facts: DataFrame, clock_origin_day: dt.date, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days from theft to the batch's day."""
    day = F.date_add(F.lit(clock_origin_day), (F.col("batch_id") - 1).cast("int"))
    lags = facts.filter(F.col("date").isNotNull()).withColumn("lag", F.datediff(day, F.col("date")))
    return lags.groupBy("batch_id").agg(
        F.count("*").alias("n"),
        F.percentile_approx("lag", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("lag", 0.9, accuracy).cast("int").alias("p90"),
    )


def distinct_keys(typed: DataFrame) -> DataFrame:
    """Distinct keys per batch.

    Exact for every batch: a sketch can miss a key even at low counts, and each task reduces its
    records to distinct (batch, key) pairs before anything is shuffled.
    """
    pairs = typed.select("batch_id", "id").distinct()
    return pairs.groupBy("batch_id").agg(F.count("id").cast("double").alias("bikes_est"))


def frequent_places(facts: DataFrame, support: float = 0.01) -> DataFrame:
    """Places named in at least ``support`` of all theft reports.

    One aggregation pass with map-side combining counts every place; the
    counts are exact, so they meet any error bound asked of an estimate.
    """
    placed = facts.filter(F.col("fact") == "stolen").withColumn("place", normalized_text(F.col("location")))
    placed = placed.filter(F.col("place").isNotNull() & (F.col("place") != ""))
    counts = placed.groupBy("place").agg(F.count("*").alias("reports_est"))
    total = counts.agg(F.sum("reports_est")).scalar()
    return counts.filter(F.col("reports_est") >= F.lit(support) * total).select("place", "reports_est")
