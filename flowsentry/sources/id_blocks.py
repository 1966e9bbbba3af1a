"""Allocate non-overlapping id blocks to concurrent writers on any shared file system."""

import random
import time
from uuid import uuid4

from pyspark.sql import SparkSession

from flowsentry.sources import files


class IdBlockAllocator:
    """Allocates id blocks using claims: empty marker files named after a block's exclusive end.

    A writer creates its claim and then checks for conflicts. If two claims overlap, at least one
    writer sees the other and retries with a higher range, so no locks or atomic renames are needed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._own_claim: str | None = None

    def any_claimed(self) -> bool:
        """Return whether any block has been allocated."""
        return bool(self._ends())

    def reserve(self, count: int, min_id: int = 1) -> int:
        """Reserve ``count`` ids above all earlier blocks; return the first, at least ``min_id``."""
        while True:
            start_id = max([min_id, *self._ends().values()])
            claim = self._claim(start_id + count)
            if all(
                end_id <= start_id
                for name, end_id in self._ends().items()
                if name != claim
            ):
                return start_id
            time.sleep(random.random() / 10)

    def _ends(self) -> dict[str, int]:
        names = files.list_dir(self._spark, self._folder)
        return {
            name: int(name.split(".")[0]) for name in names if name.endswith(".claim")
        }

    def _claim(self, end_id: int) -> str:
        """Create a claim file, delete this allocator's previous one, and return the new name."""
        previous_claim, self._own_claim = (
            self._own_claim,
            f"{end_id}.{uuid4().hex}.claim",
        )
        files.create(self._spark, f"{self._folder}/{self._own_claim}", b"")
        if previous_claim:
            fs, hadoop_path = files.get_hadoop_fs_and_path(
                self._spark, f"{self._folder}/{previous_claim}"
            )
            fs.delete(hadoop_path, False)
        return self._own_claim
