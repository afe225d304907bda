"""Streams of new files in a lake folder, told apart by name."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from starload.sources import lake

# Keeps state on disk and saves only what a micro-batch changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class FileStream(ABC):
    """A restartable stream of the files in ``lake_dir``. Names that came before are in its state, so each file comes once."""

    def __init__(self, lake_dir: str, inventory: str, checkpoint: str, files_per_trigger: int = 1000):
        self.lake_dir = lake_dir
        self.inventory = inventory
        self.checkpoint = checkpoint
        self.files_per_trigger = files_per_trigger
        self._session: SparkSession | None = None

    @abstractmethod
    def process(self, files: DataFrame, micro_batch: int) -> None:
        """Handle the new files (lake_name, path) of one micro-batch; called again with the same files if it was cut off."""

    def _files(self, spark: SparkSession) -> DataFrame:
        """The stream of files whose name is new: lake_name, path. Their contents are not read here."""
        found = (
            spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary")
            .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", str(self.files_per_trigger))
            .load(self.lake_dir)
        )
        return found.select(lake.stored_name("path").alias("lake_name"), "path").dropDuplicates(["lake_name"])

    def run(self, spark: SparkSession, stop_after_micro_batches: int | None = None) -> None:
        """Process the files that have arrived, then stop.

        By default every available file is processed (``availableNow``).
        ``stop_after_micro_batches`` instead stops the query once that many
        micro-batches have completed, as an operator stopping it mid-way
        would, or when no more files are waiting; the next run resumes from
        the checkpoint.
        """
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        self._session = spark  # a stream's own session does not adapt the number of tasks to small micro-batches
        writer = self._files(spark).writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        if stop_after_micro_batches is None:
            writer.trigger(availableNow=True).start().awaitTermination()
            return
        query = writer.trigger(processingTime="0 seconds").start()
        try:
            while True:
                progress = query.recentProgress
                done = sum(1 for p in progress if p.get("numInputRows", 0) > 0)
                idle = query.status["message"].startswith("Waiting for data")
                if done >= stop_after_micro_batches or idle or not query.isActive:
                    break
                query.awaitTermination(0.2)
        finally:
            query.stop()
