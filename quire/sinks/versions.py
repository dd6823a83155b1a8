"""Folders of data that readers see together, one complete version at a time.

A version is a small JSON file that says which folders hold the data. Data is
written to new folders first, which no reader knows; writing the next version's
file then shows all of it at once. So nothing is renamed or copied, which
matters on object stores, where a rename copies every byte. A writer that stops
midway leaves folders that no version names.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class VersionedStore:
    """The versions below the folder ``root``.

    One writer at a time: of two that write the same next version, the second
    one fails and has changed nothing.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self._made: list[str] = []
        self._shown = ""

    def _path(self, path: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def current(self) -> tuple[int, dict]:
        """Number and content of the newest version; 0 and nothing before it."""
        folder, files = self._path(f"{self.root}/versions")
        if not files.exists(folder):
            return 0, {}
        names = [s.getPath().getName() for s in files.listStatus(folder)]
        numbers = [int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit()]
        if not numbers:
            return 0, {}
        text = self.spark.read.text(f"{self.root}/versions/{max(numbers):012d}.json", wholetext=True).first()[0]
        return max(numbers), json.loads(text)

    def write(self, df: DataFrame, name: str) -> str:
        """Write ``df`` to a new folder and return its path below ``root``."""
        folder = f"{name}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        self._made.append(folder)
        return folder

    def read(self, folders: list[str], schema: str) -> DataFrame:
        """The rows of some folders; no rows for none."""
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{f}" for f in folders])

    def show(self, content: dict, after: int) -> int:
        """Make ``content`` the version after number ``after``.

        Folders that this object wrote, and that neither this version nor the
        one before it names, are then deleted. Readers of the version before
        can finish. Folders from earlier runs stay.
        """
        text = json.dumps(content)
        target, files = self._path(f"{self.root}/versions/{after + 1:012d}.json")
        stream = files.create(target, False)
        stream.write(text.encode())
        stream.close()
        for folder in [f for f in self._made if f not in text and f not in self._shown]:
            path, files = self._path(f"{self.root}/{folder}")
            files.delete(path, True)
            self._made.remove(folder)
        self._shown = text
        return after + 1
