"""A table keyed by one or more columns that grows batch by batch, safe to rerun and to restart.

Each batch is written to a folder of its own. Then a new manifest, numbered one above the last, lists all folders that
count; it gets its number by a rename that fails if the number is taken, which is atomic on HDFS. Readers follow the latest manifest, so a
batch stopped half-way leaves nothing visible and is simply written again, and of two writers at a time one fails. A
batch id that is listed already is skipped.

When enough folders of similar size have gathered, they are merged into one that keeps the latest row per key. So a
store of many thousand batches is read from a few dozen folders, and each row is rewritten only a few times.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGED_FOLDERS = 16
SEQUENCE = "_batch"  # number of the batch that wrote a row


class KeyedStore:
    def __init__(self, spark: SparkSession, root: str, key: str | list[str], schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = [key] if isinstance(key, str) else list(key)
        self.schema = schema

    # -- file system access through the Hadoop API (works for any cluster storage) --
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def manifest(self) -> dict:
        """The latest manifest: its ``number``, the ids of all ``batches``, and the ``folders`` with their levels."""
        fs, p = self._fs(f"{self.root}/_manifests")
        names = sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []
        names = [n for n in names if n.endswith(".json")]
        if not names:
            return {"number": -1, "batches": [], "folders": []}
        stream = fs.open(self._fs(f"{self.root}/_manifests/{names[-1]}")[1])
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, manifest: dict, batches: list[str], folders: list[dict]) -> None:
        """Write the next manifest under another name and give it its number, which fails if a writer was faster."""
        number = manifest["number"] + 1
        fs, draft = self._fs(f"{self.root}/_drafts/{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        try:
            stream.write(json.dumps({"number": number, "batches": batches, "folders": folders}).encode("utf-8"))
        finally:
            stream.close()
        final = self._fs(f"{self.root}/_manifests/{number:012d}.json")[1]
        fs.mkdirs(final.getParent())
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another writer changed {self.root} at the same time")

    def is_committed(self, batch_id: str) -> bool:
        return batch_id in self.manifest()["batches"]

    # -- reading and writing --
    def _rows(self, folders: list[dict]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(SEQUENCE, T.LongType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f["path"] for f in folders])

    def read(self) -> DataFrame:
        """All rows, for stores to which each key is added once."""
        return self._rows(self.manifest()["folders"]).drop(SEQUENCE)

    def _latest(self, folders: list[dict], order_cols=()) -> DataFrame:
        best = F.max_by(F.struct(*self.schema.fieldNames(), SEQUENCE), F.struct(SEQUENCE, *order_cols))
        return self._rows(folders).groupBy(*[F.col(k).alias(f"_key_{k}") for k in self.keys]).agg(best.alias("_r")).select("_r.*")

    def latest_per_key(self, order_cols: list[str]) -> DataFrame:
        """For each key the row of the latest batch (then largest ``order_cols``)."""
        return self._latest(self.manifest()["folders"], order_cols).drop(SEQUENCE)

    def append(self, df: DataFrame, batch_id: str) -> bool:
        """Write ``df`` as batch ``batch_id`` unless that batch is listed; True if written."""
        manifest = self.manifest()
        if batch_id in manifest["batches"]:
            return False
        folder = {"path": f"{self.root}/data/{batch_id}-{uuid.uuid4().hex[:8]}", "level": 0}
        (df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields], F.lit(len(manifest["batches"])).cast("long").alias(SEQUENCE))
         .write.parquet(folder["path"]))
        self._publish(manifest, [*manifest["batches"], batch_id], self._merged([*manifest["folders"], folder]))
        return True

    def _merged(self, folders: list[dict]) -> list[dict]:
        """Folders after merging those of a level that has too many, smallest first. Merged ones stay on disk for readers
        that still follow an older manifest."""
        level = 0
        while len(full := [f for f in folders if f["level"] == level]) >= MERGED_FOLDERS:
            folder = {"path": f"{self.root}/data/merged-{uuid.uuid4().hex[:12]}", "level": level + 1}
            self._latest(full).write.parquet(folder["path"])
            folders = [f for f in folders if f["level"] != level] + [folder]
            level += 1
        return folders

    def merge_new(self, df: DataFrame, batch_id: str) -> bool:
        """Add the rows of ``df`` whose key is not stored yet (one per key)."""
        manifest = self.manifest()
        if batch_id in manifest["batches"]:
            return False
        fresh = df.dropDuplicates(self.keys)
        if manifest["folders"]:
            fresh = fresh.join(self.read().select(*self.keys), self.keys, "left_anti")
        return self.append(fresh, batch_id)
