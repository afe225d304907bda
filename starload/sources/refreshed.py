"""A table that is replaced whole, and stays readable whatever happens during a refresh.

Two folders take turns. A refresh writes the new rows to the folder that readers do not use, which also replaces what a broken
refresh left there, and then notes in a small log that this folder is the current one. Writing the note is the only moment at which readers
change over, so they find either all old rows or all new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.session import path_exists

SLOTS = ("even", "odd")


class RefreshedTable:
    """The table at ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _refreshes(self) -> int:
        """How many refreshes have finished."""
        if not path_exists(self.spark, f"{self.path}/refreshes"):
            return 0
        return self.spark.read.schema("refresh int").parquet(f"{self.path}/refreshes").agg(F.max("refresh")).first()[0] or 0

    def prepare(self, rows: DataFrame) -> int:
        """Write the next contents where no reader looks; return the refresh's number for :meth:`publish`."""
        refresh = self._refreshes() + 1
        rows.write.mode("overwrite").parquet(f"{self.path}/{SLOTS[refresh % 2]}")
        return refresh

    def publish(self, refresh: int) -> None:
        """Let readers see what was prepared."""
        self.spark.createDataFrame([(refresh,)], "refresh int").coalesce(1).write.mode("append").parquet(f"{self.path}/refreshes")

    def refresh(self, rows: DataFrame) -> None:
        """Replace the table's contents."""
        self.publish(self.prepare(rows))

    def read(self) -> DataFrame:
        """The rows of the last finished refresh. They stay in place until the refresh after next begins to write."""
        refresh = self._refreshes()
        if not refresh:
            raise FileNotFoundError(f"{self.path} has never been filled")
        return self.spark.read.parquet(f"{self.path}/{SLOTS[refresh % 2]}")
