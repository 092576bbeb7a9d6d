"""Parquet tables with idempotent writes, so jobs can be retried safely.

A table is a folder partitioned by ``load``. Each write atomically adds one load partition.
Streaming services name loads after their micro-batches, so replaying a batch is a no-op.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipeguard.functions.times import utc_date
from swipeguard.sources import folders


@dataclass(frozen=True)
class Table:
    """An append-only table.

    If ``dated_by`` is set, loads are partitioned by an ``event_date`` derived from that column. Set ``sparse``
    when many tasks each produce only a few rows, to rebalance before writing and avoid small files.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    sorted_by: tuple[str, ...] = ()
    sparse: bool = False

    def create(self) -> None:
        """Create the table if it does not exist."""
        folders.make_folder(self.spark, self.path)

    def loads(self) -> list[str]:
        names = folders.list_names(self.spark, self.path)
        return [
            name.removeprefix("load=") for name in names if name.startswith("load=")
        ]

    def load_path(self, load_name: str) -> str:
        return f"{self.path}/load={load_name}"

    def read(self, load_name: str | None = None) -> DataFrame:
        """Read a snapshot of the table, or a single load if ``load_name`` is set."""
        self.create()
        partition_schema = (
            "load STRING, event_date DATE" if self.dated_by else "load STRING"
        )
        reader = self.spark.read.schema(f"{self.schema}, {partition_schema}").option(
            "basePath", self.path
        )
        return reader.parquet(self.load_path(load_name) if load_name else self.path)

    def read_stream(self, bytes_per_batch: int | None = None) -> DataFrame:
        """Stream existing and future rows.

        Each micro-batch reads all new loads, or their oldest files up to ``bytes_per_batch``.
        """
        self.create()
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup="true", maxFileAge="36500d"
        )
        return (
            reader.option("maxBytesPerTrigger", bytes_per_batch)
            if bytes_per_batch
            else reader
        ).parquet(self.path)

    def append(
        self, df: DataFrame, load_name: str | None = None, arranged: bool = False
    ) -> str:
        """Append ``df`` as a load and return the load name. Skip the write if that load already exists."""
        load_name = load_name or f"job-{uuid.uuid4().hex}"
        df = df.to(StructType.fromDDL(self.schema))
        writer = (df.hint("rebalance", *self.key) if self.sparse else df).write
        if self.dated_by:
            dated_df = (df if arranged else self.arrange(df)).withColumn(
                "event_date", utc_date(self.dated_by)
            )
            writer = dated_df.sortWithinPartitions(
                "event_date", *self.sorted_by
            ).write.partitionBy("event_date")
        folders.write_once(self.spark, writer.parquet, self.load_path(load_name))
        return load_name

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by date into evenly sized partitions to avoid small files.

        To keep a wide column out of the shuffle, call this before adding the column and then
        append with ``arranged=True``.
        """
        return (
            df.withColumn("_date", utc_date(self.dated_by))
            .hint("rebalance", "_date")
            .drop("_date")
        )

    def absent(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the table. Keys can recur across dates, so all partitions are checked."""
        return (
            df.join(self.read().select(*self.key), list(self.key), "left_anti")
            if self.loads()
            else df
        )

    def insert_absent(self, df: DataFrame, arranged: bool = False) -> str:
        """Insert rows whose key is not in the table. Expects one row per key; not safe for concurrent writers."""
        new_df = self.absent(df)
        return self.append(new_df, arranged=arranged and new_df is df)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: writes append row versions, and reads return the latest version per key.

    Write cost therefore scales with the rows written. After ``loads_per_generation`` writes, the current rows
    are compacted into a new generation folder. Reads use only the latest generation, so older ones can be expired.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    loads_per_generation: int = 64

    def read(
        self,
        before: str | None = None,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current rows, ignoring the load named ``before`` if it has already been written.

        ``prefilter`` filters row versions before the shuffle. If it keeps one version of a key, it
        must keep all newer ones.
        """
        versions = self._generation(self._last_generation()).read()
        if before:
            versions = versions.filter(~F.col("load").endswith(f"-{before}"))
        if prefilter:
            versions = prefilter(versions)
        columns = StructType.fromDDL(self.schema).names
        values = ", ".join(
            name for name in [*columns, "removed"] if name not in self.key
        )
        latest = versions.groupBy(*self.key).agg(
            F.expr(f"max_by(struct({values}), struct(load, NOT removed)) AS row")
        )
        return latest.select(*self.key, "row.*").filter("NOT removed").select(*columns)

    def upsert(
        self,
        df: DataFrame,
        load_name: str | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by key, and delete keys that are in ``replacing`` but not in ``df``."""
        load_name = load_name or uuid.uuid4().hex
        gen_id = self._last_generation()
        loads = self._generation(gen_id).loads()
        if any(name.endswith(f"-{load_name}") for name in loads):
            return
        if len(loads) >= self.loads_per_generation:
            gen_id += 1
            loads = [
                self._generation(gen_id).append(
                    self.read().withColumn("removed", F.lit(False)), "00000-start"
                )
            ]
        versions = df.withColumn("removed", F.lit(False))
        if replacing is not None:
            versions = versions.unionByName(
                replacing.withColumn("removed", F.lit(True)), allowMissingColumns=True
            )
        self._generation(gen_id).append(versions, f"{len(loads):05d}-{load_name}")

    def _generation(self, gen_id: int) -> Table:
        return Table(
            self.spark,
            f"{self.path}/generation={gen_id}",
            f"{self.schema}, removed BOOLEAN",
        )

    def _last_generation(self) -> int:
        names = folders.list_names(self.spark, self.path)
        gen_ids = sorted(
            int(name.removeprefix("generation="))
            for name in names
            if name.startswith("generation=")
        )
        return next(
            (
                gen_id
                for gen_id in reversed(gen_ids)
                if self._generation(gen_id).loads()
            ),
            0,
        )
