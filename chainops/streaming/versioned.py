"""Tables that jobs publish batch by batch, as folders that never change.

Parquet has no transactional MERGE, so a stream that maintains a keyed table
writes each batch's result to a new folder, and then a small list of the folders
that make up the table from that batch on.  Readers take the newest list, so a
folder is never rewritten while it may be read, and a retried batch simply
publishes another folder and another list for the same batch id (with the same
rows, because each batch's output is a function of the previous version and the
batch's input).

What a reader opens stays small however many batches there were: one list, and
the folders in it.  An append-only table merges every ``MERGED`` folders of one
size into one of the next size, so n batches leave less than ``MERGED`` folders
for each digit of n to that base: at most 45 after 4,096 batches.  Folders that no
list names any more, and old lists, stay until someone removes them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Folders of one size that an append-only table merges into one.
MERGED = 16
#: Lists in one folder of a manifest, and such folders in one above them.
_LISTED = 64


class DDL(str):
    """A table schema written as DDL text; turned into a StructType on the driver when used.

    Kept as text at import time because Python workers import these modules
    without a Spark session to parse DDL.
    """

    def struct(self) -> StructType:
        return StructType.fromDDL(str(self))


def _struct(schema) -> StructType:
    return schema.struct() if isinstance(schema, DDL) else schema


@dataclass(frozen=True)
class Folder:
    path: str
    size: int = 0  #: how many times its rows were merged with others
    mark: int | None = None  #: how far the job had read its input, if it keeps count itself


class Manifest:
    """Which folders make up a table, listed anew for each batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._java = spark.sparkContext._jvm

    def _newest(self, folder: str, height: int, before: int | None) -> tuple[int, str] | None:
        path = self._path(folder)
        names = [f.getPath().getName() for f in self._files.listStatus(path)] if self._files.exists(path) else []
        for number, name in sorted(((int(n.split("-")[0]), n) for n in names if n[0].isdigit()), reverse=True):
            if before is None or number * _LISTED ** height < before:
                found = self._newest(f"{folder}/{name}", height - 1, before) if height else (number, f"{folder}/{name}")
                if found:
                    return found
        return None

    def newest(self, before: int | None = None) -> tuple[int, list[Folder]] | None:
        """The last batch (before batch ``before``, if given) and the table's folders after it."""
        found = self._newest(self.root, 2, before)
        if found is None:
            return None
        stream = self._files.open(self._path(found[1]))
        try:
            return found[0], [Folder(**f) for f in json.loads(self._java.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))]
        finally:
            stream.close()

    def put(self, batch_id: int, folders: list[Folder]) -> None:
        """Make ``folders`` the table from this batch on; the list appears at once or not at all."""
        folder, name = f"{self.root}/{batch_id // _LISTED ** 2}/{batch_id // _LISTED}", f"{batch_id}-{uuid.uuid4().hex[:8]}"
        stream = self._files.create(self._path(f"{folder}/_{name}"), False)
        stream.write(bytearray(json.dumps([asdict(f) for f in folders]).encode()))
        stream.close()
        if not self._files.rename(self._path(f"{folder}/_{name}"), self._path(f"{folder}/{name}")):
            raise OSError(f"could not publish {folder}/{name}")


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType | DDL):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = _struct(schema)
        self.manifest = Manifest(spark, f"{self.root}/_manifest")

    def newest(self, before: int | None = None) -> tuple[int, Folder] | None:
        """The newest version's batch and folder (optionally older than batch ``before``)."""
        found = self.manifest.newest(before)
        return found and (found[0], found[1][0])

    def read(self, before: int | None = None) -> DataFrame | None:
        found = self.newest(before)
        return found and self.spark.read.schema(self.schema).parquet(found[1].path)

    def read_or_empty(self, before: int | None = None) -> DataFrame:
        df = self.read(before)
        return df if df is not None else self.spark.createDataFrame([], self.schema)

    def publish(self, df: DataFrame, batch_id: int, mark: int | None = None) -> str:
        path = f"{self.root}/v{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.select(*self.schema.names).write.parquet(path)
        self.manifest.put(batch_id, [Folder(path, mark=mark)])
        return path


class AppendLog:
    """An append-only table, written as one folder per micro-batch and read as a whole.

    A batch that is tried again takes the place of its earlier attempt.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | DDL):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = _struct(schema)
        self.manifest = Manifest(spark, f"{self.root}/_manifest")
        self._stored = StructType([*self.schema, StructField("batch", LongType())])

    def _write(self, df: DataFrame, name: str) -> str:
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"
        df.select(*self._stored.names).write.parquet(path)
        return path

    def _open(self, folders: list[Folder]) -> DataFrame:
        return self.spark.read.schema(self._stored).parquet(*[f.path for f in folders])

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch's rows; returns them read back."""
        found = self.manifest.newest(batch_id)
        new = Folder(self._write(df.withColumn("batch", F.lit(batch_id).cast("long")), f"b{batch_id:012d}"))
        folders = [*(found[1] if found else []), new]
        while len(folders) >= MERGED and folders[-MERGED].size == folders[-1].size:
            last, size = folders[-MERGED:], folders[-1].size + 1
            folders[-MERGED:] = [Folder(self._write(self._open(last), f"m{size}-{batch_id:012d}"), size)]
        self.manifest.put(batch_id, folders)
        return self._open([new]).drop("batch")

    def versions(self, before: int | None = None) -> DataFrame:
        """All rows (optionally of batches before ``before``) with their ``batch``."""
        found = self.manifest.newest(before)
        return self._open(found[1]) if found else self.spark.createDataFrame([], self._stored)

    def read(self, before: int | None = None) -> DataFrame:
        return self.versions(before).drop("batch")


def stage_batch(df: DataFrame, root: str, batch_id: int, schema: StructType | DDL) -> DataFrame:
    """Write one micro-batch's rows to ``root/batch=<id>`` and read them back.

    A stateful stream's batch is then used from files, so it can be joined
    and read more than once without re-running the stateful plan, and the
    merge that follows starts from a short lineage.
    """
    struct = _struct(schema)
    path = f"{root.rstrip('/')}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
    df.select(*struct.names).write.parquet(path)
    return df.sparkSession.read.schema(struct).parquet(path)
