"""Extraction of paged API listings whose length only the API knows.

Pages are requested in waves of growing size. A wave is a Spark job that lands every response, as it came and with a verdict on it,
before anything reads it; a retried task never changes what later steps see. Pages without an accepted response are requested
again in the next wave, a bounded number of times, and if one keeps failing the job fails. A listing ends at its first page
without records, never at a failed one.

All progress is in the landed responses. An extraction that was stopped goes on from them when it is started again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import json as J
from starload.sources import pages

#: Pages of one listing that a wave requests at most.
WIDEST_WAVE = 1024

Fetch = Callable[[str], tuple[int | None, str | None]]


class PageFailed(RuntimeError):
    """Some pages of a listing had no accepted response after all attempts."""


def http_get(url: str, timeout: float = 30.0) -> tuple[int | None, str | None]:
    """The status and text of one response; no status when none came in time."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return getattr(response, "status", None) or 200, response.read().decode("utf-8")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, UnicodeDecodeError):
        return None, None


def request_pages(frontier: DataFrame, url_template: str, fetch: Fetch, partitions: int) -> DataFrame:
    """One response per row of ``frontier`` (run_id, page); at most ``partitions`` requests run at once."""

    def request(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run_id, page in zip(batch["run_id"].tolist(), batch["page"].tolist(), strict=True):
                url = url_template.format(run_id=run_id, page=page)
                status, body = fetch(url)
                row = {"run_id": run_id, "page": page, "url": url, "http_status": status or 0, "body": body, "fetched_at": pd.Timestamp.now("UTC")}
                yield pd.DataFrame([row]).astype({"body": object})

    return frontier.repartition(partitions, "page", "run_id").mapInPandas(
        request, "run_id long, page int, url string, http_status int, body string, fetched_at timestamp"
    )


class Extraction:
    """The listings of some runs, extracted into ``lake``."""

    def __init__(self, spark: SparkSession, url_template: str, lake: str, runs: list[int] | None = None, fetch: Fetch = http_get,
                 attempts: int = 4, first_wave: int = 8, partitions: int = 8, pause: float = 1.0):
        """``url_template`` has the fields {page} and, with several runs, {run_id}. ``pause`` is the wait in seconds before the first retry; it doubles with each."""
        self.spark, self.url_template, self.lake, self.fetch = spark, url_template, lake.rstrip("/"), fetch
        self.attempts, self.wave, self.partitions, self.pause = attempts, first_wave, partitions, pause
        self.requested = dict.fromkeys(runs or [1], 0)
        self.ends: dict[int, int] = {}
        self.failed: dict[tuple[int, int], int] = {}
        self.waves = 0

    def _landed(self) -> DataFrame | None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.lake}/responses")
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return None
        return self.spark.read.parquet(f"{self.lake}/responses")

    def _take_in(self, responses: DataFrame) -> None:
        """Bring the frontier up to date. Only failed pages, which no wave leaves behind, and one row per run come to the driver."""
        seen = responses.groupBy("run_id", "page").agg(F.count("*").alias("tries"), F.min("records").alias("records"))
        failed = seen.filter("records is null").select("run_id", "page", "tries").collect()
        self.failed = {(r, p): n + self.failed.get((r, p), 0) for r, p, n in failed}
        for run, last, end in seen.groupBy("run_id").agg(F.max("page"), F.min(F.when(F.col("records") == 0, F.col("page")))).collect():
            self.requested[run] = max(self.requested.get(run, 0), last)
            self.ends[run] = min(filter(None, (end, self.ends.get(run))), default=None)
        self.failed = {(r, p): n for (r, p), n in self.failed.items() if not self.ends.get(r) or p < self.ends[r]}

    def run(self) -> DataFrame:
        """Request pages until every listing has ended; returns :meth:`responses`."""
        if (landed := self._landed()) is not None:
            self._take_in(landed)
            self.waves = landed.agg(F.max("wave")).first()[0] + 1
            self.failed = dict.fromkeys(self.failed, 0)  # a new start has all its attempts
        while True:
            if dead := sorted(page for page, tries in self.failed.items() if tries >= self.attempts):
                raise PageFailed(f"no accepted response after {self.attempts} attempts for (run, page) {dead[:20]}")
            new = [(r, last + i) for r, last in self.requested.items() if not self.ends.get(r) for i in range(1, self.wave + 1)]
            if not new and not self.failed:
                return self.responses()
            if self.failed:
                time.sleep(min(self.pause * 2 ** (max(self.failed.values(), default=1) - 1), 60))
            frontier = self.spark.createDataFrame([*self.failed, *new], "run_id long, page int")
            judged = pages.page_status(request_pages(frontier, self.url_template, self.fetch, self.partitions))
            records = F.when(F.col("reason").isNull(), F.size("bikes")).alias("records")
            target = f"{self.lake}/responses/wave={self.waves}"
            judged.select("run_id", "page", "url", "http_status", "body", "fetched_at", "reason", records).write.parquet(target)
            self._take_in(self.spark.read.parquet(target))
            self.waves, self.wave = self.waves + 1, min(self.wave * 2, WIDEST_WAVE)

    def responses(self) -> DataFrame:
        """All landed responses before the end of their listing, failed ones included, with ``reason`` and the number of ``records``."""
        found = self._landed()
        ends = self.spark.createDataFrame([(r, e) for r, e in self.ends.items() if e], "run_id long, end int")  # one row per run
        return found.join(F.broadcast(ends), "run_id").filter("page < end").drop("end", "wave")

    def land_records(self) -> DataFrame:
        """Land the records of all accepted pages as NDJSON, each with its run, page, URL and place; returns :func:`read_records`."""
        accepted = self.responses().filter("reason is null").withColumn("http_status", F.lit(200))
        lines = pages.page_records(accepted, keep=["run_id", "page", "url"]).select(F.to_json(F.struct("run_id", "page", "url", "element", "record")))
        lines.write.mode("overwrite").text(f"{self.lake}/records")
        return read_records(self.spark, f"{self.lake}/records")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed records: run_id, page, url, element, record."""
    line = F.parse_json("value")
    return spark.read.option("lineSep", "\n").text(path).select(
        *[F.variant_get(line, f"$.{name}", kind).alias(name) for name, kind in (("run_id", "long"), ("page", "int"), ("url", "string"), ("element", "int"))],
        J.field(line, "record").alias("record"),
    )
