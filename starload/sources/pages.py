"""Paged search API responses: acceptance, envelope unnesting and a partitioned source.

A response is accepted when its status is 200 and its body is a JSON object,
with no repeated key, whose ``bikes`` member is an array. Each element of
that array is one record.

:class:`PagedApiSource` is a Python data source that requests one URL per
(run, page): the requests are split over a bounded number of partitions, so
at most that many run at once, each with a timeout and a few retries on
throttling, server errors, timeouts and dropped connections. A task retry would fetch again, so extraction
lands what it fetched once and later steps read the landed copy.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from starload.functions import json as J

PAGE_SCHEMA = "run_id bigint, page int, url string, ok boolean, body string"
# Characters of responses that a task gathers before it hands them to Spark.
BATCH_CHARS = 4_000_000


def page_status(pages: DataFrame) -> DataFrame:
    """Add ``parsed`` and ``reason`` (NULL when accepted) to API responses."""
    parsed = pages.withColumn("parsed", J.parse("body"))
    bikes = F.try_variant_get(F.col("parsed"), "$.bikes", "array<variant>")
    first = F.regexp_extract(F.col("body"), r"^\s*(\S)", 1)
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(F.col("parsed").isNull() & ~J.is_json("body"), F.lit("unparsable"))
        .when(F.col("parsed").isNull(), F.lit("repeated_key"))
        .when(first != "{", F.lit("not_object"))
        .when(bikes.isNull(), F.lit("no_bikes_array"))
    )
    return parsed.withColumns({"reason": reason, "bikes": bikes})


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Rejected responses with their status and reason."""
    return page_status(pages).filter(F.col("reason").isNotNull()).select(
        "page_id", "run_id", "page", "http_status", "reason"
    )


def page_records(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of an accepted response's ``bikes`` array: ``element`` (1-based) and ``record``."""
    keep = keep or ["page_id"]
    status = page_status(pages).filter(F.col("reason").isNull())
    exploded = status.select(*keep, F.posexplode("bikes").alias("pos", "record"))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("element"), "record")


def is_object(record) -> F.Column:
    return F.startswith(F.schema_of_variant(record), F.lit("OBJECT"))


class _Requests(InputPartition):
    def __init__(self, pairs):
        super().__init__(pairs)
        self.pairs = pairs


class PagedApiReader(DataSourceReader):
    def __init__(self, options):
        self.template = options["url"]
        self.runs = [int(r) for r in options.get("runs", "1").split(",") if r.strip()]
        first, last = options.get("pages", "1-8").split("-")
        self.pages = list(range(int(first), int(last) + 1))
        self.parallelism = max(1, int(options.get("partitions", "4")))
        self.timeout = float(options.get("timeout", "30"))
        self.retries = int(options.get("retries", "2"))

    def partitions(self):
        pairs = [(r, p) for r in self.runs for p in self.pages]
        n = min(self.parallelism, max(1, len(pairs)))
        return [_Requests(pairs[i::n]) for i in range(n)]

    def _fetch(self, url):
        import urllib.error
        import urllib.request

        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                    return True, resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                if err.code in (429, 500, 502, 503, 504) and attempt < self.retries:
                    time.sleep(min(2 ** attempt, 30))
                    continue
                return False, None
            except OSError as err:  # timeouts and dropped connections; a missing file stays missing
                if isinstance(getattr(err, "reason", err), FileNotFoundError) or attempt == self.retries:
                    return False, None
                time.sleep(min(2 ** attempt, 30))
        return False, None

    def read(self, partition):
        """Record batches that end once their bodies reach :data:`BATCH_CHARS`, so that a task holds few pages at a time."""
        import pyarrow as pa

        schema = pa.schema([("run_id", pa.int64()), ("page", pa.int32()), ("url", pa.string()), ("ok", pa.bool_()), ("body", pa.string())])

        def batch(rows):
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema=schema)

        rows, chars = [], 0
        for run_id, page in partition.pairs:
            url = self.template.format(run_id=run_id, page=page)
            ok, body = self._fetch(url)
            rows.append((run_id, page, url, ok, body))
            chars += len(url) + len(body or "")
            if chars >= BATCH_CHARS:
                yield batch(rows)
                rows, chars = [], 0
        if rows:
            yield batch(rows)


class PagedApiSource(DataSource):
    """``spark.read.format('paged_api')`` with options url (a template with {run_id} and {page}),
    runs (comma-separated), pages ('first-last'), partitions, timeout (seconds) and retries."""

    @classmethod
    def name(cls):
        return "paged_api"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return PagedApiReader(self.options)


def read_paged(spark, url_template: str, runs: list[int], pages: tuple[int, int] = (1, 8),
               partitions: int = 4, timeout: float = 30.0, retries: int = 2) -> DataFrame:
    """One row per requested (run, page): run_id, page, url, ok, body."""
    spark.dataSource.register(PagedApiSource)
    return (
        spark.read.format("paged_api")
        .option("url", url_template).option("runs", ",".join(str(r) for r in runs))
        .option("pages", f"{pages[0]}-{pages[1]}").option("partitions", str(partitions))
        .option("timeout", str(timeout)).option("retries", str(retries))
        .load()
    )
