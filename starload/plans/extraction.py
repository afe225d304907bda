"""Jobs over responses of the paged search API.

Each public function taking ``(spark, folder)`` reads the ``api_pages`` table
(one row per HTTP response) from that folder. Responses are judged by
:func:`starload.sources.pages.page_status`; accepted envelopes are unnested
into one row per record.

Landing keeps every page with its own URL: records are written as NDJSON in
``<lake>/records/run_id=R/page=P/`` (one file per page, lines in array
order, no colon in any name) and the page index, with status and reason, in
``<lake>/pages/``. Later steps read the landed copy, never the API again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starload.functions import json as J
from starload.operators import scd2
from starload.plans.bikes import LoadTimes
from starload.plans.warehouse import BATCH_SOURCE, Feed, Warehouse
from starload.session import save, use_utc, work_dir
from starload.sources import lake, landed, pages
from starload.sources.listing import Extraction
from starload.sources.tables import read_table

PAGE_KEY = ["run_id", "page"]
# Of the records loaded together, the last one per bike wins, in run, page and array order.
PAGE_SPEC = scd2.Scd2Spec(tracked=scd2.BIKE_SPEC.tracked, order_by=("run_id", "page", "element", "page_id"))


def api_pages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "api_pages")


def json_unnest_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of each accepted response's ``bikes`` array."""
    return pages.page_records(api_pages(spark, folder), keep=["page_id"]).select("page_id", "element", "record")


def rejected_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that were not accepted, with their status and the reason."""
    return pages.rejected_pages(api_pages(spark, folder))


def records_with_ids(responses: DataFrame) -> DataFrame:
    """Records of accepted responses with run, page, URL, element and the id as decimal text."""
    recs = pages.page_records(responses, keep=["run_id", "page", "url"])
    return recs.withColumn("id", J.key_field(F.col("record"), "id"))


def page_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: pages fetched, accepted and rejected, records held and distinct ids among them."""
    status = pages.page_status(api_pages(spark, folder))
    per_run = status.groupBy("run_id").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.sum(F.when(F.col("reason").isNull(), F.size("bikes")).otherwise(0)).cast("long").alias("records"),
    )
    ids = records_with_ids(api_pages(spark, folder)).groupBy("run_id").agg(
        F.count_distinct("id").alias("distinct_ids")
    )
    return per_run.join(ids, "run_id", "left").select(
        "run_id", "pages", "accepted", (F.col("pages") - F.col("accepted")).alias("rejected"), "records",
        F.coalesce("distinct_ids", F.lit(0)).alias("distinct_ids"),
    )


def page_cross_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes that appear on two or more pages of the same run."""
    recs = records_with_ids(api_pages(spark, folder)).filter(F.col("id").isNotNull())
    per_id = recs.groupBy("run_id", "id").agg(
        F.count_distinct("page").alias("pages"), F.min("page").alias("first_page"), F.max("page").alias("last_page")
    )
    return per_id.filter(F.col("pages") >= 2)


def land_pages(responses: DataFrame, lake_root: str) -> int:
    """Land accepted records per run and page, and the page index; return the records written.

    Each page's records go to one file in array order: the rows are
    clustered by (run_id, page) and sorted by element before the write. A
    page holds at most the API's page size, so no file grows with the data.
    """
    status = pages.page_status(responses)
    status.select("page_id", *PAGE_KEY, "url", "http_status", "fetched_at", "reason").write.mode("overwrite").parquet(
        f"{lake_root}/pages"
    )
    key = [*PAGE_KEY, "page_id"]  # a page that was requested again has a response of its own
    recs = pages.page_records(responses, keep=key)
    lines = recs.repartition(*key).sortWithinPartitions(*key, "element").select(*key, F.to_json("record").alias("value"))
    written = Observation("landed_records")
    lines.observe(written, F.count("*").alias("n")).write.mode("overwrite").partitionBy(*key).text(f"{lake_root}/records")
    return int(written.get["n"])


def read_landed_pages(spark: SparkSession, lake_root: str) -> DataFrame:
    """Records read back from landed page files: run_id, page, url, element, id, record."""
    files = spark.read.text(f"{lake_root}/records", wholetext=True)
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    split = files.select("page_id", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
    index = spark.read.parquet(f"{lake_root}/pages").select("page_id", *PAGE_KEY, "url")
    recs = split.join(index, "page_id").select(
        F.col("run_id").cast("long").alias("run_id"), F.col("page").cast("int").alias("page"), "url",
        (F.col("pos") + 1).cast("int").alias("element"), F.parse_json("line").alias("record"),
    )
    return recs.withColumn("id", J.key_field(F.col("record"), "id")).select(
        "run_id", "page", "url", "element", "id", "record"
    )


def page_extract_land(spark: SparkSession, folder: str) -> DataFrame:
    """Land accepted pages' records as NDJSON per run and page, then read them back with their URL."""
    root = work_dir(spark, "page-lake")
    land_pages(api_pages(spark, folder), root)
    return read_landed_pages(spark, root)


def run_times(responses: DataFrame) -> DataFrame:
    """Each run's load time: its last fetch."""
    return responses.groupBy("run_id").agg(F.max("fetched_at").alias("batch_ts"))


def typed_run_records(records: DataFrame, responses: DataFrame) -> DataFrame:
    """The records that are objects, typed, with their run's load time."""
    objects = records.filter(pages.is_object(F.col("record")))
    return landed.typed_fields(objects, record="record").drop("record").join(run_times(responses), "run_id")


def run_dimension(typed: DataFrame) -> DataFrame:
    """The bike dimension of typed run records. Runs apply in the order of their load times, equal times together."""
    batches = typed.withColumn("batch", F.unix_micros(F.col("batch_ts").cast("timestamp")))
    return scd2.backfill(batches, PAGE_SPEC, batch_col="batch", ts_col="batch_ts").select(*PAGE_SPEC.columns)


def pages_to_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The bike dimension loaded from extraction runs."""
    responses = api_pages(spark, folder)
    return run_dimension(typed_run_records(pages.page_records(responses, keep=["page_id", *PAGE_KEY]), responses))


#: Records of landed page files. A run is loaded as part of the batch of all runs with the same last fetch.
PAGES = Feed(
    lineage="page_id bigint, run_id bigint, page int, element int",
    order=("run_id", "page", "element", "page_id"),
    rejected="page_id bigint, run_id bigint, page int, http_status int, reason string",
    staged=("raw", "page_id", "run_id", "page", "url", "element", "copied_at", "ingested_at", "batch_id"),
    kept=("page_id", "run_id", "page", "url", "element"),
)


def read_page_files(spark: SparkSession, files: str) -> DataFrame:
    """Landed page files, each one JSON document however many lines it takes: page_id, parsed, bikes, reason.

    A file is named by its ``page_id``. ``reason`` tells why a file is no JSON array; other files are not affected by it.
    """
    texts = spark.read.option("recursiveFileLookup", "true").text(files, wholetext=True)
    docs = texts.select(lake.stored_name().cast("long").alias("page_id"), "value", J.parse("value").alias("parsed"))
    bikes = F.try_variant_get("parsed", "$", "array<variant>")
    reason = (
        F.when(F.col("parsed").isNull() & ~J.is_json("value"), J.UNPARSABLE)
        .when(F.col("parsed").isNull(), J.REPEATED_KEY)
        .when(bikes.isNull(), "not_array")
    )
    return docs.select("page_id", bikes.alias("bikes"), reason.alias("reason"))


def load_page_files(warehouse: Warehouse, files: str, responses: DataFrame) -> list[int]:
    """Load the runs whose page files have landed, through to theft facts; return the batches that were loaded.

    Every object in a page's array is staged with its run, page and URL, which ``responses`` gives. Responses that were not accepted
    and malformed files go to the quarantine with the reason. A run is logged once its dimension and facts are written and checked.
    Runs that are logged are left alone, so the job can be started again at any time. ``warehouse`` must take :data:`PAGES`.
    """
    spark = responses.sparkSession
    batch = LoadTimes.number(F.col("batch_ts")).alias("batch_id")
    index = responses.join(run_times(responses), "run_id").select("page_id", *PAGE_KEY, "url", "http_status", "batch_ts", batch)
    index = index.join(F.broadcast(warehouse.log(spark).select("batch_id")), "batch_id", "left_anti")  # one row per batch
    docs = save(read_page_files(spark, files).join(index, "page_id"))
    staged = docs.filter("reason is null").select(
        "page_id", *PAGE_KEY, "url", "batch_id", F.col("batch_ts").alias("copied_at"), F.posexplode("bikes").alias("place", "raw")
    )
    staged = staged.withColumn("element", (F.col("place") + 1).cast("int")).drop("place").filter(pages.is_object(F.col("raw")))
    refused = pages.rejected_pages(responses).join(index.select("page_id", "batch_id"), "page_id")
    malformed = docs.filter("reason is not null").select(*refused.columns)
    warehouse.stage_records(staged, refused.unionByName(malformed), index.select("batch_id").distinct(), BATCH_SOURCE)
    return warehouse.apply_pending(spark)


def extract_and_land(spark: SparkSession, url_template: str, runs: list[int], lake_root: str, **options) -> DataFrame:
    """Extract every page of the given runs, then land their records per run and page.

    See :class:`starload.sources.listing.Extraction` for the ``options``; a page that keeps failing fails the job. Returns one row per response: run_id, page, url,
    accepted, reason and records (elements of an accepted page).
    """
    responses = Extraction(spark, url_template, lake_root, runs, **options).run()
    accepted = responses.filter("reason is null").withColumns({"page_id": F.xxhash64("run_id", "page"), "http_status": F.lit(200)})
    land_pages(accepted, f"{lake_root}/landed")
    return responses.select(
        "run_id", "page", "url", F.col("reason").isNull().alias("accepted"), "reason", F.coalesce("records", F.lit(0)).cast("long").alias("records")
    )
