"""Versioned parquet snapshots: a table updated in place by writing complete new versions.

Without a transactional table format, a keyed store is kept as numbered snapshot folders under one
root. A writer reads the latest complete version, computes the next one and writes it under the
next number; a version counts only once its _SUCCESS marker exists, so a writer that dies midway
leaves an incomplete folder that readers ignore and a retry writes beside. Writing a version that
already completed is skipped, which makes replayed streaming batches no-ops. Nothing is deleted.

In a store of batches each version holds its own rows only. Every MERGED versions are written once more as one sorted
run, every MERGED runs as a larger one, and so on. Readers take the largest runs, so that a store of a thousand
batches is read from a few folders, and each row is written once more for every tenfold growth.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from fieldhouse.session import exists, file_system

_VERSION = re.compile(r"^v=(\d+)(?:-[0-9a-f]+)?$")
_RUN = re.compile(r"^from=(\d+)-count=(\d+)-[0-9a-f]+$")
#: So many neighbouring versions, or runs of equal size, are merged into one run.
MERGED = 10


class SnapshotTable:
    """The versions under a folder. With `order`, merged runs are sorted by these columns, so that file statistics skip data."""

    def __init__(self, spark: SparkSession, root: str, order: list[str] | None = None, merged: int = MERGED):
        self.spark = spark
        self.root = root.rstrip("/")
        self.order = order or []
        self.merged = merged

    def _folders(self, parent: str, name: re.Pattern) -> dict[tuple[int, ...], list[str]]:
        """{numbers in the name: folders}, complete or not, from one listing."""
        fs, path = file_system(self.spark, parent)
        out: dict[tuple[int, ...], list[str]] = {}
        for status in fs.listStatus(path) if fs.exists(path) else []:
            m = name.match(status.getPath().getName())
            if m and status.isDirectory():
                out.setdefault(tuple(map(int, m.groups())), []).append(status.getPath().toString())
        return out

    def _complete(self, folders: list[str]) -> str | None:
        return next((f for f in sorted(folders) if exists(self.spark, f"{f}/_SUCCESS")), None)

    def pieces(self) -> list[tuple[int, int, str]]:
        """(first version, number of versions, folder) of the fewest folders that hold all complete versions, in order.

        Markers are looked up only for folders that no larger run covers.
        """
        found: list[tuple[int, int, str]] = []
        covered: set[int] = set()
        runs = self._folders(f"{self.root}/merged", _RUN)
        versions = {(v, 1): folders for (v,), folders in self._folders(self.root, _VERSION).items()}
        for (first, count), folders in sorted((runs | versions).items(), key=lambda r: -r[0][1]):
            folder = None if first in covered else self._complete(folders)
            if folder:
                found.append((first, count, folder))
                covered.update(range(first, first + count))
        return sorted(found)

    def versions(self) -> list[int]:
        """The numbers of complete versions, in order."""
        return [v for first, count, _ in self.pieces() for v in range(first, first + count)]

    def latest(self, before: int | None = None) -> tuple[int, str] | None:
        for (v,), folders in sorted(self._folders(self.root, _VERSION).items(), reverse=True):
            folder = self._complete(folders) if before is None or v < before else None
            if folder:
                return v, folder
        return None

    def read(self, before: int | None = None) -> DataFrame | None:
        found = self.latest(before)
        return None if found is None else self.spark.read.parquet(found[1])

    def _union(self, pieces: list[tuple[int, int, str]]) -> DataFrame:
        return self.spark.read.option("mergeSchema", "true").parquet(*[folder for _, _, folder in pieces])

    def read_all(self) -> DataFrame | None:
        """The rows of every complete version, for stores whose versions each hold one batch's own rows.

        Columns that some versions lack are null there. Readers pick the latest row of each key.
        """
        pieces = self.pieces()
        return self._union(pieces) if pieces else None

    def append(self, rows: DataFrame, version: int) -> bool:
        """Write one batch's own rows as a version unless it exists, and merge what is due; True when written now."""
        written = self.write(rows, version)
        self.merge()
        return written

    def merge(self) -> None:
        """Write neighbouring versions or runs of equal size as one run wherever there are enough of them.

        A run covers its versions once it is complete, so readers see the same rows at any time, and a merge that
        was stopped is made up for by the next.
        """
        pieces, size = self.pieces(), 1
        while any(count >= size for _, count, _ in pieces):
            for start in [first for first, count, _ in pieces if count == size and first % (size * self.merged) == 0]:
                parts = [p for p in pieces if p[1] == size and start <= p[0] < start + size * self.merged]
                if len(parts) == self.merged:
                    rows = self._union(parts)
                    by = [c for c in self.order if c in rows.columns]
                    if by:
                        rows = rows.repartitionByRange(*by).sortWithinPartitions(*by)
                    rows.write.mode("errorifexists").parquet(
                        f"{self.root}/merged/from={start:012d}-count={size * self.merged}-{uuid.uuid4().hex[:8]}")
            pieces, size = self.pieces(), size * self.merged

    def add_missing(self, rows: DataFrame, key: list[str]) -> DataFrame:
        """Add the rows whose key isn't stored yet as a version of their own; return all rows."""
        stored = self.read_all()
        if stored is not None:
            rows = rows.join(stored.select(*key).distinct(), key, "left_anti")
        if stored is None or not rows.isEmpty():
            self.append(rows, max(self.versions(), default=-1) + 1)
        return self.read_all()

    def write(self, df: DataFrame, version: int) -> bool:
        """Write a complete version unless it already exists; True when written now."""
        folders = self._folders(self.root, _VERSION).get((version,), [])
        if self._complete(folders):
            return False
        folder = f"{self.root}/v={version:012d}"
        if folders:
            folder = f"{folder}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(folder)
        return True
