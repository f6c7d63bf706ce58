"""Versions of a state table: what each batch brought, with a full copy now and then.

A batch is written as the newest image of each key that it has, without reading the table.  The table after a batch is the last full copy
before it and the batches since, reduced to the newest image per key.  An image that comes again in a later batch keeps the batch that brought it first.
Any batch can be read back until it is expired.  Batches are named by a day or a number, whose order is theirs; writing one again replaces it.

    path/batches/      one row for each batch, also for those that brought nothing
    path/changes/      newest images per key, by batch
    path/copies/       full copies, by batch
    path/readable/     the first batch that can still be read, after an expiry
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tramline.operators.merge import state_order, top_per_key
from tramline.sinks.table import partitioned_write, state_schema
from tramline.sources.tables import read_parquet_folder
from tramline.spec import BUS_STATUS, TableSpec
from tramline.streaming.fs import delete, exists


class Expired(ValueError):
    """The batch can no longer be read back."""


class StateVersions:
    """The versions kept below ``path``; a full copy follows every ``copy_every`` batches."""

    def __init__(self, spark: SparkSession, path: str, batch_type: str = "date", copy_every: int = 10, spec: TableSpec = BUS_STATUS):
        self.spark, self.path, self.batch_type, self.copy_every, self.spec = spark, path, batch_type, copy_every, spec
        self.columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in state_schema(spec))
        # Folders written by this object, the only ones that it ever deletes.
        self.made: set[str] = set()

    def _read(self, name: str, columns: str) -> DataFrame:
        return read_parquet_folder(self.spark, f"{self.path}/{name}", f"{columns}, batch {self.batch_type}")

    def _folder(self, kind: str, batch: Any) -> str:
        return f"{self.path}/{kind}/batch={batch}"

    def batches(self) -> list:
        """All batches so far, in order; one short row each."""
        return [r["batch"] for r in self._read("batches", "position int").select("batch").distinct().orderBy("batch").collect()]

    def first_readable(self) -> Any | None:
        """The oldest batch that was not expired; None before any expiry."""
        return self._read("readable", "position int").agg(F.max("batch")).first()[0]

    def add(self, images: DataFrame, batches: DataFrame) -> None:
        """Store one or more batches: state rows with a column ``batch``, and a frame with the names of all of them.

        A first load may bring years of batches at once; they are reduced and written together.
        """
        newest = top_per_key(images.select(*state_schema(self.spec).names, "batch"), ["batch", *self.spec.state_key], state_order(self.spec))
        names = [r["batch"] for r in batches.select("batch").distinct().collect()]
        partitioned_write(newest, f"{self.path}/changes", ["batch"])
        partitioned_write(batches.select("batch").distinct().withColumn("position", F.lit(0)), f"{self.path}/batches", ["batch"])
        self.made |= {self._folder("changes", b) for b in names}
        for batch in self.batches()[self.copy_every - 1 :: self.copy_every]:
            if batch >= min(names, default=batch) and self._above_floor(batch):
                self.copy(batch)

    def _above_floor(self, batch: Any) -> bool:
        first = self.first_readable()
        return first is None or batch >= first

    def copy(self, batch: Any) -> None:
        """Write the whole table as it stood after a batch."""
        self._state_at(batch, before=True).write.mode("overwrite").parquet(self._folder("copies", batch))
        self.made.add(self._folder("copies", batch))

    def _last_copy(self, batch: Any, before: bool) -> Any | None:
        """The last batch with a complete copy up to ``batch``, or before it."""
        for known in reversed(self.batches()):
            if (known < batch or (known == batch and not before)) and exists(self.spark, f"{self._folder('copies', known)}/_SUCCESS"):
                return known
        return None

    def _state_at(self, batch: Any, before: bool = False) -> DataFrame:
        copied = self._last_copy(batch, before)
        since = self._read("changes", self.columns).where(F.col("batch") <= F.lit(batch))
        rows = since.withColumnRenamed("batch", "written_batch")
        if copied is not None:
            copy = read_parquet_folder(self.spark, self._folder("copies", copied), f"{self.columns}, written_batch {self.batch_type}")
            rows = copy.unionByName(rows.where(F.col("written_batch") > F.lit(copied)))
        # Of equal images that of the earliest batch is taken.
        number = F.unix_date("written_batch") if self.batch_type == "date" else F.col("written_batch")
        return top_per_key(rows.withColumn("_age", -number), list(self.spec.state_key), [*state_order(self.spec), "_age"]).drop("_age")

    def state_at(self, batch: Any) -> DataFrame:
        """The table after ``batch`` and before the next: state rows, and ``written_batch`` that brought each."""
        if not self._above_floor(batch):
            raise Expired(f"batch {batch} has expired; the first that can be read is {self.first_readable()}")
        return self._state_at(batch)

    def expire(self, keep: int = 10) -> list[str]:
        """Keep the latest batches readable, and give up the space of older ones; the table itself stays as it is.

        Folders that this object wrote are deleted.  Those of earlier runs are returned, for whoever manages the storage to delete.
        """
        known = self.batches()
        if len(known) <= keep:
            return []
        base, first = known[-keep - 1], known[-keep]
        # What the kept batches build on: the table before the first of them.
        if self._last_copy(base, before=False) != base:
            self.copy(base)
        self.spark.createDataFrame([(0, first)], f"position int, batch {self.batch_type}").coalesce(1).write.mode("overwrite").parquet(f"{self.path}/readable/first={first}")
        unneeded = [self._folder("changes", b) for b in known if b <= base] + [self._folder("copies", b) for b in known if b < base]
        unneeded = [folder for folder in unneeded if exists(self.spark, folder)]
        for folder in self.made.intersection(unneeded):
            delete(self.spark, folder)
        return [folder for folder in unneeded if folder not in self.made]

    def history(self) -> DataFrame:
        """For each readable batch the rows of the table after it, and the keys that it added and replaced.

        A key has one row at most for each readable batch, and one for the table before them.
        """
        known = self.batches()
        readable = [b for b in known if self._above_floor(b)]
        earlier = [b for b in known if not self._above_floor(b)]
        keys, order = list(self.spec.state_key), state_order(self.spec)
        changes = self._read("changes", self.columns).where(F.col("batch") >= F.lit(readable[0] if readable else None))
        rows = changes.select(*keys, "batch", F.struct(*order).alias("_at"))
        if earlier:
            rows = rows.unionByName(self._state_at(earlier[-1]).select(*keys, F.lit(None).cast(self.batch_type).alias("batch"), F.struct(*order).alias("_at")))
        before = F.max("_at").over(Window.partitionBy(*keys).orderBy(F.col("batch").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1))
        each = rows.withColumn("_before", before).groupBy("batch").agg(
            F.count(F.when(F.col("_before").isNull(), 1)).alias("new_rows"), F.count(F.when(F.col("_at") > F.col("_before"), 1)).alias("replaced_rows")
        )
        names = self.spark.createDataFrame([(b,) for b in [None, *readable]], f"batch {self.batch_type}")
        counts = names.join(F.broadcast(each), names["batch"].eqNullSafe(each["batch"]), "left").select(
            names["batch"], *[F.coalesce(c, F.lit(0)).alias(c) for c in ("new_rows", "replaced_rows")]
        )
        # One row for each readable batch.
        so_far = F.sum("new_rows").over(Window.orderBy(F.col("batch").asc_nulls_first()))
        return counts.select("batch", so_far.alias("state_rows"), "new_rows", "replaced_rows").where("batch is not null")
