"""A stored table of which an update reads and rewrites only the parts it touches.

Rows lie in buckets by a hash of their keys.  An update writes new files for the touched
buckets and then, in one step, a small file that names the current files of every bucket.
Readers therefore see an update whole or not at all, and one that stops midway is simply
run again.  What an update replaces is removed by the next one of the same run, so that
readers that have just started can finish.  One update runs at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.sources.sinks import hadoop_fs


class BucketStore:
    """The table of ``schema`` below the folder ``root``, in buckets by the columns ``keys``.

    More buckets make small updates cheaper and add files; the number is fixed by the
    first update.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.buckets = self._state().get("buckets", buckets)
        self._replaced: list[str] = []
        self._made: set[str] = set()

    # -- which files are current ---------------------------------------------

    def _states(self) -> list[str]:
        fs, folder = hadoop_fs(self.spark, f"{self.root}/states")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(n for n in names if n.endswith(".json") and not n.startswith("."))

    def _state(self) -> dict:
        states = self._states()
        if not states:
            return {}
        fs, path = hadoop_fs(self.spark, f"{self.root}/states/{states[-1]}")
        stream = fs.open(path)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, number: int, places: dict[str, str]) -> None:
        states = self._states()
        name = f"{int(states[-1][:-5]) + 1 if states else 1:012d}.json"
        fs, draft = hadoop_fs(self.spark, f"{self.root}/drafts/{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps({"number": number, "buckets": self.buckets, "places": places}), "utf-8"))
        stream.close()
        target = hadoop_fs(self.spark, f"{self.root}/states/{name}")[1]
        fs.mkdirs(target.getParent())
        if not fs.rename(draft, target):
            raise RuntimeError(f"another update of {self.root} has finished meanwhile")
        self._made.add(f"states/{name}")
        self._replaced += [f"states/{s}" for s in states if f"states/{s}" in self._made]

    @property
    def number(self) -> int:
        """Number of the last finished update; 0 before the first."""
        return self._state().get("number", 0)

    # -- rows ------------------------------------------------------------------

    def bucket(self) -> Column:
        """The bucket of a row that has the key columns."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` belong to."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """All current rows, or those of some buckets."""
        places = self._state().get("places", {})
        wanted = places if buckets is None else [str(b) for b in buckets if str(b) in places]
        paths = [f"{self.root}/{places[b]}" for b in wanted]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame, buckets: Sequence[int], number: int) -> None:
        """Make ``rows`` the whole content of ``buckets``, as update ``number``."""
        for path in self._replaced:
            fs, old = hadoop_fs(self.spark, f"{self.root}/{path}")
            fs.delete(old, True)
        self._replaced = []
        places = self._state().get("places", {})
        folder = f"updates/{number:09d}-{uuid.uuid4().hex[:12]}"
        out = rows.select(*self.schema.fieldNames(), self.bucket().alias("bucket")).hint("rebalance", "bucket")
        out.write.partitionBy("bucket").parquet(f"{self.root}/{folder}")
        fs, written = hadoop_fs(self.spark, f"{self.root}/{folder}")
        found = {s.getPath().getName() for s in fs.listStatus(written)}
        for b in buckets:
            old = places.pop(str(b), None)
            if old in self._made:
                self._replaced.append(old)
            if f"bucket={b}" in found:
                places[str(b)] = f"{folder}/bucket={b}"
                self._made.add(places[str(b)])
        self._commit(number, places)
