"""Versioned tables updated once per micro-batch or job run.

A streaming job that upserts into a Parquet table writes each micro-batch's
result as a new version folder named after the batch id and reads the newest
version with a smaller id as its starting state. A batch replayed after a
restart therefore rewrites its own version from the same starting state,
which makes ``foreachBatch`` writes idempotent (exactly-once effect) without
a transactional table format.

Tables with a key are cut into buckets by its hash. A version then lists the
folder of every bucket, so that a merge reads and rewrites only the buckets
that its rows touch. The list is written last: a job that stops in between
leaves the version before it in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "batch="
_BUCKET, _FOLDER = "_bucket", "_folder"
#: Buckets of a new table. A large one may take some thousand; a table keeps the number that it began with.
BUCKETS = 64


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, p, p.getFileSystem(conf)

    def versions(self) -> list[int]:
        """Batch ids of complete versions, ascending."""
        jvm, p, fs = self._fs()
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit() and done:
                out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def version_path(self, batch_id: int) -> str:
        return f"{self.path}/{_PREFIX}{batch_id:012d}"

    def state_before(self, batch_id: int) -> DataFrame | None:
        """The newest complete version written by an earlier batch, if any."""
        earlier = [v for v in self.versions() if v < batch_id]
        return self._read(earlier[-1]) if earlier else None

    def latest(self) -> DataFrame | None:
        v = self.versions()
        return self._read(v[-1]) if v else None

    def _read(self, version: int) -> DataFrame:
        rows = self.spark.read.parquet(self.version_path(version))
        return self._read_buckets(self._folders(version)) if rows.columns == [_BUCKET, _FOLDER] else rows

    def _folders(self, version: int) -> dict[int, str | None]:
        """The folder of each bucket in a version, null for an empty one."""
        return dict(self.spark.read.parquet(self.version_path(version)).collect())

    def _read_buckets(self, folders: dict[int, str | None]) -> DataFrame | None:
        paths = [f"{self.path}/{folder}/{_BUCKET}={k}" for k, folder in folders.items() if folder]
        return self.spark.read.option("mergeSchema", True).parquet(*paths) if paths else None

    def update(self, rows: DataFrame, keys: list[str], combine: Callable[[DataFrame | None, DataFrame], DataFrame],
               batch_id: int | None = None) -> DataFrame:
        """Write the next version, or that of ``batch_id``, from the buckets that ``rows`` touch, and return it.

        ``combine`` gets what these buckets hold so far (None if nothing) and
        the rows, and returns all that they are to hold. Rows with equal
        ``keys`` lie in one bucket. All updates of a table take the same keys.
        """
        done = self.versions()
        version = (done[-1] + 1 if done else 0) if batch_id is None else batch_id
        earlier = [v for v in done if v < version]
        before = self.spark.read.parquet(self.version_path(earlier[-1])) if earlier else None
        listed = before is not None and before.columns == [_BUCKET, _FOLDER]
        folders = dict(before.collect()) if listed else dict.fromkeys(range(self.buckets))
        in_bucket = F.pmod(F.xxhash64(*keys), F.lit(len(folders))).cast("int").alias(_BUCKET)
        rows = rows.persist()
        touched = [r[0] for r in rows.select(in_bucket).distinct().collect()]
        folder = f"files-{version:012d}-{uuid.uuid4().hex[:8]}"
        if before is not None and not listed:  # written as a whole, so all of it is cut into buckets now
            touched = list(folders)
        if touched:
            old = self._read_buckets({k: folders[k] for k in touched}) if listed else before
            whole = combine(old, rows).select("*", in_bucket)
            # Large buckets are written by several tasks, small ones together.
            whole.sparkSession.sql(f"select /*+ rebalance({_BUCKET}) */ * from {{whole}}", whole=whole).write.partitionBy(_BUCKET).parquet(f"{self.path}/{folder}")
            jvm, _, fs = self._fs()
            names = [f.getPath().getName() for f in fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}"))]
            filled = {int(name.split("=")[1]) for name in names if name.startswith(f"{_BUCKET}=")}
            folders |= {k: folder if k in filled else None for k in touched}
        rows.unpersist()
        listing = pa.table({_BUCKET: pa.array(folders, pa.int32()), _FOLDER: pa.array(folders.values(), pa.string())})
        self.write(self.spark.createDataFrame(listing).coalesce(1), version)
        return self._read_buckets(folders) if any(folders.values()) else rows.limit(0)

    def merge(self, rows: DataFrame, keys: list[str], replace: bool = True, batch_id: int | None = None) -> DataFrame:
        """Write the next version with ``rows`` merged in by key, and return it.

        Rows of the table with the same keys give way, or stay if ``replace``
        is false. Either way merging the same rows again changes nothing.
        """
        def combine(old: DataFrame | None, new: DataFrame) -> DataFrame:
            if old is None:
                return new
            if replace:
                old = old.join(new.select(*keys), keys, "left_anti")
            else:
                new = new.join(old.select(*keys), keys, "left_anti")
            return new.unionByName(old, allowMissingColumns=True)

        return self.update(rows, keys, combine, batch_id)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.version_path(batch_id))


class AppendLog:
    """An append-only table with one folder per batch; a replay rewrites its folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)
        self.spark = spark

    def before(self, batch_id: int) -> DataFrame | None:
        ids = [v for v in self.table.versions() if v < batch_id]
        if not ids:
            return None
        return self.spark.read.parquet(*[self.table.version_path(v) for v in ids])

    def all(self) -> DataFrame | None:
        ids = self.table.versions()
        if not ids:
            return None
        return self.spark.read.parquet(*[self.table.version_path(v) for v in ids])

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the rows of a batch and return them as written."""
        self.table.write(df, batch_id)
        return self.spark.read.schema(df.schema).parquet(self.table.version_path(batch_id))
