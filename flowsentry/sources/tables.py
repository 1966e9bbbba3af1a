"""File-based output tables with atomic overwrites.

Spark's overwrite mode deletes existing data before the new data is committed. Here new data is
written to a fresh ``generation=N`` directory, and a small JSON manifest then points readers to it::

    <table>/generation=3/<partition column>=<value>/part-....parquet
    <table>/_commits/3.json

A job that fails before the manifest is written leaves the table unchanged. Concurrent writers are
not supported.
"""

import json
import secrets
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit, try_element_at
from pyspark.sql.types import StructType

from flowsentry.sources import files

# A long-running writer retains this many of its own latest generations for in-flight readers.
RETAINED_GENERATIONS = 10
# Generations written by this process, keyed by table path. Only these are eligible for cleanup.
_own_generations: defaultdict[str, list[int]] = defaultdict(list)


class GenerationStore:
    """Manages the numbered generation directories under a path and their commit manifests."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def folder(self, generation: int) -> str:
        """Return the data directory of a generation."""
        return f"{self.path}/generation={generation}"

    def record_path(self, generation: int) -> str:
        """Return the manifest path of a generation."""
        return f"{self.path}/_commits/{generation}.json"

    def numbers(self) -> list[int]:
        """List all generations that have a data directory, committed or not."""
        return sorted(
            map(int, _list_partition_values(self.spark, self.path, "generation"))
        )

    def next_number(self) -> int:
        """Return a generation number higher than that of any previous write attempt."""
        return max([*self.numbers(), *self._committed()], default=0) + 1

    def current(self) -> dict[str, Any]:
        """Return the latest manifest, or an empty dict before the first commit."""
        latest_generation = max(self._committed(), default=None)
        if latest_generation is None:
            return {}
        return json.loads(files.read(self.spark, self.record_path(latest_generation)))

    def commit(self, generation: int, manifest: dict[str, Any]) -> None:
        """Commit a generation by writing its manifest."""
        files.create(
            self.spark, self.record_path(generation), json.dumps(manifest).encode()
        )

    def _committed(self) -> list[int]:
        names = files.list_dir(self.spark, f"{self.path}/_commits")
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]


class Table:
    """An output table, optionally partitioned by one column of dates, numbers or path-safe strings.

    A missing table reads as empty if ``schema`` is given; otherwise reading it raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        schema: StructType | None = None,
        file_format: str = "parquet",
        kept_generations: int = RETAINED_GENERATIONS,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._schema = schema
        self._format = file_format
        self._generations = GenerationStore(spark, path)
        self._kept_generations = kept_generations
        self._own_generations = _own_generations[path]

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._generations.current())

    def version(self) -> str:
        """Return a version identifier for the data last written with `replace`."""
        return self._generations.folder(self._generations.current()["base"])

    def last_batch_id(self) -> int | None:
        """Return the micro-batch ID of the last overwrite, used to detect replays."""
        return self._generations.current().get("batch_id")

    def partitions(self) -> list[str]:
        """List the table's partition values as strings."""
        return sorted(self._partition_folders(self._generations.current()))

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot. If ``partitions`` is given, prune the rest before listing files."""
        manifest = self._generations.current()
        if not manifest:
            if self._schema is None:
                raise FileNotFoundError(f"No table has been written to {self.path}")
            return self._empty(self._schema)
        if manifest["partition_by"] is None:
            return self._scan([self._generations.folder(manifest["base"])], manifest)
        partition_dirs = self._partition_folders(manifest)
        selected = (
            partition_dirs.keys()
            if partitions is None
            else partition_dirs.keys() & map(str, partitions)
        )
        return self._scan(
            [partition_dirs[value] for value in sorted(selected)], manifest
        )

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Atomically overwrite the whole table with ``df``, which may be derived from it."""
        generation = self._write_generation(df)
        self._commit(
            generation, self._new_record(generation, df) | {"batch_id": batch_id}
        )

    def replace_partitions(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically overwrite the partitions present in ``df``, leaving the others unchanged.

        ``check`` receives the written data and can raise to abort the commit.
        """
        generation = self._write_generation(df)
        generation_dir = self._generations.folder(generation)
        manifest = self._generations.current() or self._new_record(generation, df)
        if check is not None:
            check(self._scan([generation_dir], manifest))
        written_partitions = _list_partition_values(
            self.spark, generation_dir, self.partition_by
        )
        partition_overrides = manifest["replaced"] | dict.fromkeys(
            written_partitions, generation
        )
        self._commit(
            generation,
            manifest | {"replaced": partition_overrides, "batch_id": batch_id},
        )

    def append(self, df: DataFrame) -> None:
        """Append to a partitioned table, creating it if it does not exist.

        Appends are not atomic. An interrupted one may leave some files; retry with the missing rows.
        """
        manifest = self._generations.current()
        if not manifest:
            generation = self._generations.next_number()
            manifest = self._new_record(generation, df)
            self._generations.commit(generation, manifest)
        partition_overrides = from_json(
            lit(json.dumps(manifest["replaced"])), "map<string,int>"
        )
        generation_col = coalesce(
            try_element_at(partition_overrides, col(self.partition_by).cast("string")),
            lit(manifest["base"]),
        )
        writer = df.withColumn("generation", generation_col).write.mode("append")
        # Attempts with the same ID share a staging directory and would commit a killed attempt's files.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.partitionBy("generation", self.partition_by).save(
            self.path, self._format
        )

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories that a retention policy can delete between jobs."""
        manifest = self._generations.current()
        if not manifest:
            return []
        partition_column = manifest["partition_by"]
        active_generations = _get_referenced_generations(manifest)
        candidate_dirs = []
        for generation in self._generations.numbers():
            generation_dir = self._generations.folder(generation)
            if generation not in active_generations:
                candidate_dirs.append(generation_dir)
            elif partition_column is not None:
                values = _list_partition_values(
                    self.spark, generation_dir, partition_column
                )
                candidate_dirs += [
                    f"{generation_dir}/{partition_column}={value}" for value in values
                ]
        active_dirs = set(self._partition_folders(manifest).values())
        return [path for path in candidate_dirs if path not in active_dirs]

    def _new_record(self, generation: int, df: DataFrame) -> dict[str, Any]:
        """Build a manifest. Partitions are in ``base`` unless ``replaced`` maps them to a later generation."""
        return {
            "base": generation,
            "replaced": {},
            "format": self._format,
            "partition_by": self.partition_by,
            "schema": df.schema.toNullable().jsonValue(),
        }

    def _partition_folders(self, manifest: dict[str, Any]) -> dict[str, str]:
        partition_column = manifest.get("partition_by")
        if partition_column is None:
            return {}
        base_values = _list_partition_values(
            self.spark, self._generations.folder(manifest["base"]), partition_column
        )
        generation_by_partition = (
            dict.fromkeys(base_values, manifest["base"]) | manifest["replaced"]
        )
        return {
            value: f"{self._generations.folder(generation)}/{partition_column}={value}"
            for value, generation in generation_by_partition.items()
        }

    def _empty(self, schema: StructType) -> DataFrame:
        # limit(0) tells the optimiser that the relation is empty.
        return self.spark.createDataFrame([], schema).limit(0)

    def _scan(self, paths: list[str], manifest: dict[str, Any]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if not paths:
            return self._empty(schema)
        df = self.spark.read.load(paths, manifest["format"], schema, basePath=self.path)
        return df.selectExpr(*map("`{}`".format, schema.names))

    def _write_generation(self, df: DataFrame) -> int:
        generation = self._generations.next_number()
        generation_dir = self._generations.folder(generation)
        df.write.save(generation_dir, self._format, partitionBy=self.partition_by)
        self._own_generations.append(generation)
        return generation

    def _commit(self, generation: int, manifest: dict[str, Any]) -> None:
        """Commit, then delete expired, unreferenced generations written by this process."""
        self._generations.commit(generation, manifest)
        expired_generations = set(self._own_generations[: -self._kept_generations])
        for expired in expired_generations - _get_referenced_generations(manifest):
            self._own_generations.remove(expired)
            for path in (
                self._generations.folder(expired),
                self._generations.record_path(expired),
            ):
                fs, hadoop_path = files.get_hadoop_fs_and_path(self.spark, path)
                fs.delete(hadoop_path, True)


def _get_referenced_generations(manifest: dict[str, Any]) -> set[int]:
    return {manifest["base"], *manifest["replaced"].values()}


def _list_partition_values(
    spark: SparkSession, path: str, partition_column: str
) -> list[str]:
    prefix = f"{partition_column}="
    names = files.list_dir(spark, path)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]
