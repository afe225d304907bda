"""Audits and repair of the star schema an older loader left behind.

Each job takes ``(spark, folder)`` and reads ``bike_versions`` (the old
type-2 bike dimension) and ``theft_events`` (its factless facts). Parquet
does not enforce the declared constraints, so the audits report violations
as rows instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import audit
from starload.operators.calendar import in_calendar
from starload.operators.scd2 import BIKE_SPEC
from starload.session import use_utc
from starload.sources.tables import read_table

# Columns the schema declares NOT NULL.
REQUIRED = {
    "bike_versions": {"surrogateId", "valid_from", "valid_to", "isActive", "entryHash"},
    "theft_events": {"surrogateId"},
}


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, folder, "bike_versions"), read_table(spark, folder, "theft_events")


def audit_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every column of both old tables, flagging required columns that hold NULLs."""
    versions, events = _tables(spark, folder)
    return audit.null_counts(versions, "bike_versions", REQUIRED["bike_versions"]).unionByName(
        audit.null_counts(events, "theft_events", REQUIRED["theft_events"])
    )


def audit_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values of declared unique keys; a bike id is unique among active versions only."""
    versions, events = _tables(spark, folder)
    return audit.union_all([
        audit.duplicate_keys(versions, "surrogateId", "bike_versions.surrogateId"),
        audit.duplicate_keys(versions, "id", "bike_versions.id active", where=F.col("isActive")),
        audit.duplicate_keys(events, "surrogateId", "theft_events.surrogateId"),
    ])


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Old facts whose bike id has no version, or whose date has no calendar row."""
    versions, events = _tables(spark, folder)
    no_bike = audit.missing_parents(events, F.col("bikeid").cast("string"), versions, F.col("id")).select(
        "surrogateId", F.lit("bike").alias("check_name"), F.col("bikeid").cast("string").alias("value")
    )
    no_day = events.filter(F.col("date").isNotNull() & ~in_calendar(F.col("date"))).select(
        "surrogateId", F.lit("date").alias("check_name"), F.date_format("date", "yyyy-MM-dd").alias("value")
    )
    return no_bike.unionByName(no_day)


def audit_version_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping or gapped periods and wrong active flags in the old bike history."""
    versions, _ = _tables(spark, folder)
    return audit.period_problems(versions, BIKE_SPEC).select("id", "surrogateId", "problem")


def legacy_dim_repair(spark: SparkSession, folder: str) -> DataFrame:
    """A clean history from the old versions: repeats dropped, periods chained, one active version."""
    versions, _ = _tables(spark, folder)
    return audit.repair_history(versions, BIKE_SPEC)


# ----- the same results stated in SQL, for DuckDB with the tables as views under their names ----

_COLUMNS = {
    "bike_versions": ["surrogateId", "id", "description", "frame_model", "manufacturer_name", "serial",
                      "valid_from", "valid_to", "isActive", "entryHash"],
    "theft_events": ["surrogateId", "bikeid", "date", "fact", "location"],
}
NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
    f"{str(c in REQUIRED[t]).lower()} AS required, "
    f"{str(c in REQUIRED[t]).lower()} AND count(*) FILTER (WHERE \"{c}\" IS NULL) > 0 AS violated FROM {t}"
    for t, cols in _COLUMNS.items() for c in cols
)
DUPLICATE_KEYS_SQL = """SELECT 'bike_versions.surrogateId' AS check_name, CAST(surrogateId AS VARCHAR) AS value, count(*) AS occurrences
FROM bike_versions WHERE surrogateId IS NOT NULL GROUP BY surrogateId HAVING count(*) > 1
UNION ALL
SELECT 'bike_versions.id active', id, count(*) FROM bike_versions WHERE isActive AND id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'theft_events.surrogateId', CAST(surrogateId AS VARCHAR), count(*) FROM theft_events
WHERE surrogateId IS NOT NULL GROUP BY surrogateId HAVING count(*) > 1"""
ORPHAN_FACTS_SQL = """SELECT surrogateId, 'bike' AS check_name, CAST(bikeid AS VARCHAR) AS value FROM theft_events t
WHERE bikeid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bike_versions v WHERE v.id = CAST(t.bikeid AS VARCHAR))
UNION ALL
SELECT surrogateId, 'date', strftime(date, '%Y-%m-%d') FROM theft_events
WHERE date IS NOT NULL AND (date < DATE '2000-01-01' OR date > DATE '2027-05-18')"""
BROKEN_PERIODS_SQL = """WITH v AS (SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from, surrogateId) AS nxt
           FROM bike_versions WHERE id IS NOT NULL)
SELECT id, surrogateId, 'overlap' AS problem FROM v WHERE valid_to > nxt
UNION ALL SELECT id, surrogateId, 'gap' FROM v WHERE valid_to < nxt
UNION ALL SELECT id, surrogateId, 'inactive_open' FROM v WHERE NOT isActive AND valid_to = TIMESTAMP '9999-02-20 00:00:00'
UNION ALL SELECT id, surrogateId, 'active_closed' FROM v WHERE isActive AND valid_to <> TIMESTAMP '9999-02-20 00:00:00'
UNION ALL SELECT id, NULL, 'multiple_active' FROM v GROUP BY id HAVING count(*) FILTER (WHERE isActive) > 1
UNION ALL SELECT id, NULL, 'no_active' FROM v GROUP BY id HAVING count(*) FILTER (WHERE isActive) = 0"""
REPAIRED_HISTORY_SQL = """WITH v AS (SELECT * FROM bike_versions WHERE id IS NOT NULL),
kept AS (SELECT * FROM v QUALIFY lag(row(description, frame_model, manufacturer_name, serial))
             OVER (PARTITION BY id ORDER BY valid_from, surrogateId)
         IS DISTINCT FROM row(description, frame_model, manufacturer_name, serial))
SELECT surrogateId, id, description, frame_model, manufacturer_name, serial, valid_from,
       coalesce(lead(valid_from) OVER w, TIMESTAMP '9999-02-20 00:00:00') AS valid_to,
       lead(valid_from) OVER w IS NULL AS isActive,
       md5(to_json([id, description, frame_model, manufacturer_name, serial])::VARCHAR) AS entryHash
FROM kept WINDOW w AS (PARTITION BY id ORDER BY valid_from, surrogateId)"""
