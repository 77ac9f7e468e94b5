"""Exactly-once output for ``foreachBatch`` sinks.

Each micro-batch writes into a fresh attempt folder and then records a commit
file naming what it wrote. Readers only open committed folders, and a replayed
batch (after a restart between the write and Spark's own checkpoint commit) finds
its commit file and is skipped, so rows are neither lost nor repeated.
"""

from __future__ import annotations

import itertools
import json

from pyspark.sql import DataFrame, SparkSession

from ..operators.store import _fs, path_exists, read_text_file, write_text_file


class BatchCommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_path(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{batch_id:012d}.json"

    def committed(self, batch_id: int) -> dict | None:
        text = read_text_file(self.spark, self._commit_path(batch_id))
        return json.loads(text) if text else None

    def attempt_folder(self, name: str, batch_id: int) -> str:
        k = 0
        while path_exists(self.spark, f"{self.root}/{name}/batch={batch_id:012d}-{k}"):
            k += 1
        return f"{self.root}/{name}/batch={batch_id:012d}-{k}"

    def commit(self, batch_id: int, outputs: dict) -> None:
        write_text_file(self.spark, self._commit_path(batch_id), json.dumps(outputs))

    def _names(self) -> list[str]:
        """The commit files in batch order, from one listing."""
        fs, p, _ = _fs(self.spark, f"{self.root}/_commits")
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().endswith(".json"))

    def _newest_first(self):
        for name in reversed(self._names()):
            yield int(name.removesuffix(".json")), json.loads(read_text_file(self.spark, f"{self.root}/_commits/{name}"))

    def newest(self, name: str) -> tuple[int, dict] | None:
        """The last batch whose record holds ``name``, with its record; older files stay unread."""
        return next(((n, record) for n, record in self._newest_first() if name in record), None)

    def since(self, name: str) -> list[tuple[int, dict]]:
        """The batches after that one, in order; all if there is none."""
        return list(itertools.takewhile(lambda b: name not in b[1], self._newest_first()))[::-1]

    def batches(self) -> list[dict]:
        """All commit records in batch order."""
        return [record for _, record in self._newest_first()][::-1]

    def paths(self, name: str) -> list[str]:
        return [rec[name] for rec in self.batches() if rec.get(name)]

    def read(self, name: str, schema) -> DataFrame:
        paths = self.paths(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
