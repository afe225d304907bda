"""Jobs over landed NDJSON lines: validation, staging, typing and file reports.

Each public function takes ``(spark, folder)``, reads the ``landed_lines``
table from that folder and returns a DataFrame. Jobs that must leave durable
output (the stage, the quarantine, NDJSON in the lake) write it under a fresh
folder inside the session's checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import json as J
from starload.functions.hashing import fingerprint
from starload.operators import facts as facts_op
from starload.operators.keys import with_dense_key
from starload.plans import reports
from starload.plans.bikes import FEED_CLOCK, RECORD_ORDER
from starload.plans.warehouse import STAGE_COLUMNS, Warehouse
from starload.session import materialize, use_utc, work_dir
from starload.sources import lake, landed
from starload.sources.tables import read_table

RECORD_KEY = ["filename", "line_no", "element"]
# JSON's names for Spark's variant types; all others are numbers.
JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "landed_lines")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return landed.records(landed_lines(spark, folder))


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return landed.typed_records(landed_lines(spark, folder))


def staged_rows(lines: DataFrame) -> DataFrame:
    """Stage rows of every accepted record: the raw document with its lineage, not yet ingested."""
    return landed.records(lines).select(
        "raw", "filename", FEED_CLOCK.ts("batch_id").alias("copied_at"),
        F.lit(None).cast("timestamp_ntz").alias("ingested_at"), "url", "batch_id", "line_no", "element",
    )


def stage_with_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every accepted record, partitioned by batch, and quarantine rejected files' bad lines."""
    wh = Warehouse(work_dir(spark, "stage"), FEED_CLOCK)
    wh.stage_batches(landed_lines(spark, folder))
    return wh.stage(spark)


def json_project_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The fields the loader uses, typed: key as decimal text, text attributes, flag and epoch."""
    return _typed(spark, folder).select(*RECORD_KEY, "id", *landed.TRACKED, "stolen", "date_stolen",
                                        "stolen_location", "location_found")


def fact_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Each record labelled stolen or found, with the location field that goes with the label."""
    return facts_op.classify(_typed(spark, folder)).select(*RECORD_KEY, "fact", "location")


def row_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """MD5 fingerprint of [id, description, frame_model, manufacturer_name, serial] per record."""
    typed = _typed(spark, folder)
    return typed.select(*RECORD_KEY, fingerprint("id", *landed.TRACKED).alias("entryHash"))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """A dense key per record in (batch_id, landed_at, filename, line_no, element) order."""
    recs = _records(spark, folder).select(*RECORD_ORDER)
    keyed = with_dense_key(recs, "sk", [F.col(c) for c in RECORD_ORDER])
    return keyed.select(*RECORD_KEY, "sk")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that cannot be loaded, with its reason, written to the quarantine table."""
    wh = Warehouse(work_dir(spark, "quarantine"), FEED_CLOCK)
    wh.stage_batches(landed_lines(spark, folder))
    return wh.quarantine(spark).select("filename", "line_no", "batch_id", "reason", "line")


def batch_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, blank and invalid lines, acceptance and records it yields."""
    return landed.file_counts(landed_lines(spark, folder)).select(
        "filename", "batch_id", "lines", "blank", "invalid", "accepted", "records"
    )


def source_json_variant(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank lines of accepted files as one semi-structured value each (arrays stay whole)."""
    classified = landed.classify_lines(landed.distinct_lines(landed_lines(spark, folder)))
    return landed.accepted_lines(classified).select("filename", "line_no", F.col("parsed").alias("raw"))


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files rejected whole: file, batch, first invalid line, its reason and the number of bad lines."""
    classified = landed.classify_lines(landed.distinct_lines(landed_lines(spark, folder)))
    return landed.rejected_files(classified)


def json_strip_outer_array(spark: SparkSession, folder: str) -> DataFrame:
    """Records of accepted files: an object line is one row, an array line one row per element."""
    return _records(spark, folder).select(*RECORD_KEY, "raw")


def stage_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Stage rows not yet processed, after batches 1 to 30 have been marked."""
    wh = Warehouse(work_dir(spark, "pending"), FEED_CLOCK)
    wh.stage_batches(landed_lines(spark, folder))
    wh.mark(spark, range(1, 31))
    return wh.pending(spark)


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append each batch's stage rows to one table in batch order, never rewriting earlier rows."""
    lines = landed_lines(spark, folder)
    rows = staged_rows(lines)
    target = work_dir(spark, "append")
    # Written once by batch; each append then reads only its own partition.
    by_batch = work_dir(spark, "append-source")
    rows.write.partitionBy("batch_id").parquet(by_batch)
    source = spark.read.parquet(by_batch).withColumn("batch_id", F.col("batch_id").cast("long"))
    batch_ids = sorted(r[0] for r in source.select("batch_id").distinct().collect())
    for b in batch_ids:
        part = source.filter(F.col("batch_id") == b).select(*[c for c in STAGE_COLUMNS if c != "ingested_at"])
        append_rows(part, target)
    return spark.read.parquet(target).select(*STAGE_COLUMNS)


def append_rows(rows: DataFrame, target: str) -> None:
    """Append ``rows`` to the table at ``target``; stage columns not listed are written as NULL."""
    full = rows.select(*[
        F.col(c) if c in rows.columns else F.lit(None).cast("timestamp_ntz").alias(c)
        for c in STAGE_COLUMNS
    ])
    full.write.mode("append").parquet(target)


def sink_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Write every record as one compact JSON line, replacing the target folder, and read it back."""
    target = work_dir(spark, "ndjson")
    # The target already holds an earlier file, which the write must replace.
    spark.createDataFrame([('{"earlier": true}',)], "value string").write.text(target)
    lake.write_ndjson(_records(spark, folder), target)
    return spark.read.text(target).select(F.parse_json("value").alias("record"))


def lake_land_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Land each batch's records under ``bikes_<yyyyMMddTHHmmss>_<batch_id>/`` and count them."""
    root = work_dir(spark, "lake")
    return lake.land_batches(_records(spark, folder), root, work_dir(spark, "lake-scratch"), FEED_CLOCK)


def stage_export(spark: SparkSession, files: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Stage a full export of NDJSON files of any size; (records, quarantined lines), read back from ``root``.

    Every line is judged alone: a bad one is set aside with its number, reason and text, and rejects no other. Records keep the number of
    their line. Many tasks read one file.
    """
    classified = materialize(landed.classify_lines(lake.read_file_lines(spark, files)))
    good = classified.filter(F.col("kind").isin(J.OBJECT, J.ARRAY))
    records = landed.explode_records(good, keep=["filename", "line_no"]).withColumnRenamed("raw", "record")
    records.withColumn("id", J.key_field(F.col("record"), "id")).write.parquet(f"{root}/records")
    bad = classified.filter(F.col("kind").isin(*J.BAD_LINE_REASONS))
    bad.select("filename", "line_no", F.col("kind").alias("reason"), "line").write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/records"), spark.read.parquet(f"{root}/quarantine")


def late_landing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files landed at or after the end of their batch's day, with whole hours late."""
    return reports.late_files(landed_lines(spark, folder), FEED_CLOCK)


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Files some of whose lines were landed more than once."""
    return reports.repeated_landings(landed_lines(spark, folder))


def manufacturer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Manufacturer names that differ only in case or white space."""
    return reports.name_variants(_typed(spark, folder))


def landed_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields the records carry, with which JSON types and from which batch to which."""
    fields = _records(spark, folder).select("batch_id", "raw").lateralJoin(spark.tvf.variant_explode(F.col("raw").outer()))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    named = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    return fields.groupBy(F.col("key").alias("field"), F.coalesce(named[kind], F.lit("number")).alias("json_type")).agg(
        F.count("*").alias("records"), F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch")
    )


def hot_key_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten keys with the most records and their share of all records."""
    return reports.hot_keys(_typed(spark, folder))


def approx_distinct_bikes_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The number of different keys in each batch."""
    return reports.distinct_keys(_typed(spark, folder))


# ----- the same results stated in SQL, for DuckDB with the tables as views under their names ----

LATE_FILES_SQL = """WITH f AS (SELECT filename, min(landed_at) AS landed_at, min(batch_id) AS batch_id
           FROM landed_lines GROUP BY filename),
t AS (SELECT *, TIMESTAMP '2026-09-01 00:00:00' + batch_id * INTERVAL 1 DAY AS batch_ts FROM f)
SELECT filename, batch_id, landed_at, CAST(floor(epoch_us(landed_at - batch_ts) / 3600000000) AS BIGINT) AS hours_late
FROM t WHERE landed_at >= batch_ts"""
REPEATED_LANDINGS_SQL = """WITH l AS (SELECT filename, line_no, count(*) AS n, min(batch_id) AS batch_id
           FROM landed_lines GROUP BY filename, line_no)
SELECT filename, min(batch_id) AS batch_id, max(n) AS copies, sum(n) - count(*) AS extra_rows
FROM l GROUP BY filename HAVING max(n) > 1"""
