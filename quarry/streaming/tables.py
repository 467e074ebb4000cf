"""Tables that a stream keeps current: one row per key after every batch.

A table has two folders, written in turn. A batch reads the newest version before its own
and writes the next one into the other folder, so a version stays complete until its
successor is. A batch that runs again after a failure finds the version it started from
and writes the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = ("a", "b")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write into ``folder`` has ended."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


@dataclass
class CurrentTable:
    """A table at ``folder`` with the columns in ``schema`` (a DDL string)."""

    spark: SparkSession
    folder: str
    schema: str

    def _read(self, slot: str) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, version long").parquet(f"{self.folder}/{slot}")

    def _newest(self, before: int | None = None) -> str | None:
        versions = {}
        for slot in SLOTS:
            if is_complete(self.spark, f"{self.folder}/{slot}"):
                row = self._read(slot).select("version").first()
                if row and (before is None or row[0] < before):
                    versions[row[0]] = slot
        return versions[max(versions)] if versions else None

    def read(self, before: int | None = None) -> DataFrame:
        """The newest version, or the newest of a batch before ``before``; no rows if there is none."""
        slot = self._newest(before)
        return self._read(slot).drop("version") if slot else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows``, which may come from :meth:`read` with this batch's id, the version of a batch."""
        slot = next(slot for slot in SLOTS if slot != self._newest(batch_id))
        rows.withColumn("version", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{self.folder}/{slot}")

    def upsert(self, changed: DataFrame, keys: list[str], batch_id: int) -> None:
        """Replace the rows whose keys are in ``changed`` and add new ones."""
        kept = self.read(batch_id).join(changed.select(*keys), keys, "left_anti")
        self.write(kept.unionByName(changed.select(*kept.columns)), batch_id)
