"""A numbered manifest: what a table consists of right now, switched in one step.

Every change writes a new numbered entry that describes the whole table.  An
entry is written under another name first and then renamed, so readers find it
whole or not at all.  Only the newest entry is ever read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Manifest:
    def __init__(self, spark: SparkSession, folder: str):
        jvm, hadoop = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path
        self._text = jvm.org.apache.commons.io.IOUtils
        self.folder = folder.rstrip("/")
        self._files = self._path(self.folder).getFileSystem(hadoop)

    def latest(self) -> tuple[int, dict]:
        """Number and content of the newest entry; 0 and nothing if there is none."""
        folder = self._path(self.folder)
        if not self._files.exists(folder):
            return 0, {}
        names = [status.getPath().getName() for status in self._files.listStatus(folder)]
        number = max((int(name) for name in names if name.isdigit()), default=0)
        return number, self.read(number) if number else {}

    def read(self, number: int) -> dict:
        stream = self._files.open(self._path(f"{self.folder}/{number:012d}"))
        try:
            return json.loads(self._text.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def commit(self, number: int, content: dict) -> None:
        """Write entry ``number``, one more than the newest; fails if another writer was faster."""
        draft, target = self._path(f"{self.folder}/_{uuid.uuid4().hex}"), self._path(f"{self.folder}/{number:012d}")
        stream = self._files.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(draft, target):
            self._files.delete(draft, False)
            raise RuntimeError(f"entry {number} of {self.folder} was written by another job")

    def remove(self, folder: str) -> None:
        """Delete a folder of data; callers pass only folders that they wrote themselves in this run."""
        self._files.delete(self._path(folder), True)
