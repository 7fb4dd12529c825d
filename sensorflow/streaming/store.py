"""What a streaming job writes, and the state it carries from one micro-batch to the next.

A job that runs in ``foreachBatch`` writes each table of batch ``id`` to ``<name>/batch_id=<id>``.
When all of them are written, one small file, the batch's manifest, names the tables that make up
the state and holds single values such as the largest event time. A batch counts once its manifest
is there:

* Outputs of a batch appear together; those of an interrupted batch stay out of sight until Spark
  runs it again with the same id and rows, and replaces them.
* A batch finds its state in the manifest of the one before, however many ran earlier.
* State that no manifest needs any more is deleted by the run that wrote it.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.sinks.files import for_each_batch

#: So many tables of changes are merged into one.
MERGED_TABLES = 8

Merge = Callable[[DataFrame], DataFrame]


def latest_rows(*keys: str) -> Merge:
    """Of rows with a ``batch_id``, keep those that the latest batch wrote for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        latest = F.max("batch_id").over(Window.partitionBy(*keys))
        return rows.withColumn("__latest", latest).where("batch_id = __latest").drop("__latest")

    return merge


class BatchStore:
    """Tables of a streaming job under ``root``.

    State is read as the batches before the current one left it. ``query`` is the streaming query
    that writes here; stop it to end a job that runs on a trigger.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.query = None
        self.batch_id = -1
        self._before = self._now = {"state": {}, "values": {}}
        self._made: list[str] = []

    def run(self, batch: DataFrame, batch_id: int, handler: Callable[[DataFrame, BatchStore], None]) -> None:
        """Let ``handler`` process a batch, unless that was done before, and make its tables count."""
        if self._exists(self._manifest(batch_id)):
            return
        if batch_id != self.batch_id + 1 or batch_id == 0:
            self._now = self._read_manifest(batch_id - 1) if batch_id else {"state": {}, "values": {}}
        self.batch_id = batch_id
        self._before, self._now = self._now, json.loads(json.dumps(self._now))
        batch.persist()
        try:
            handler(batch, self)
        except BaseException:
            self.batch_id = -1
            raise
        finally:
            batch.unpersist()
        self._write_manifest()
        self._delete_superseded()

    # Outputs

    def write(self, rows: DataFrame, name: str) -> None:
        """Write the batch's part of output ``name``."""
        rows.write.mode("overwrite").parquet(self.path(name, self.batch_id))

    def read_all(self, name: str) -> DataFrame:
        """Output ``name`` of all complete batches, with their ``batch_id``."""
        return self.spark.read.parquet(f"{self.root}/{name}").where(F.col("batch_id") <= self.last_batch())

    def read_output(self, name: str = "output") -> DataFrame:
        """Output ``name`` of all complete batches."""
        return self.read_all(name).drop("batch_id")

    # State

    def value(self, name: str):
        """A single value that an earlier batch kept, or null."""
        return self._before["values"].get(name)

    def keep_value(self, name: str, value) -> None:
        self._now["values"][name] = value

    def state(self, name: str, merge: Merge | None = None) -> DataFrame | None:
        """Table ``name`` as earlier batches left it, if any; give ``merge`` if it has changes."""
        return self._merged(name, self._before["state"].get(name), merge)

    def keep(self, rows: DataFrame, name: str) -> None:
        """Replace state table ``name``."""
        self._write_state(rows, name, [], 1)

    def change(self, rows: DataFrame, name: str, merge: Merge) -> None:
        """Add the batch's changes to state table ``name``.

        Whenever ``MERGED_TABLES`` tables hold changes of equally many batches, they become one
        by ``merge``, which receives rows with their ``batch_id``. So a change is written again only
        as often as the number of batches has digits, and few tables are read at once.
        """
        tables, changes, batches = self._before["state"].get(name, []), [], 1
        while [t[1] for t in tables[1 - MERGED_TABLES :]] == [batches] * (MERGED_TABLES - 1):
            tables, changes = tables[: 1 - MERGED_TABLES], tables[1 - MERGED_TABLES :] + changes
            batches *= MERGED_TABLES
        if changes:
            now = rows.withColumn("batch_id", F.lit(self.batch_id))
            rows = merge(self._tables(name, changes).unionByName(now)).drop("batch_id")
        self._write_state(rows, name, tables, batches)

    def latest(self, name: str, merge: Merge | None = None) -> DataFrame | None:
        """State table ``name`` as the last complete batch left it, if any."""
        last = self.last_batch()
        return self._merged(name, self._read_manifest(last)["state"].get(name), merge) if last >= 0 else None

    def _merged(self, name: str, tables: list | None, merge: Merge | None) -> DataFrame | None:
        if not tables:
            return None
        rows = self._tables(name, tables)
        return (merge(rows) if len(tables) > 1 else rows).drop("batch_id")

    def _tables(self, name: str, tables: list) -> DataFrame:
        return self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*[self.path(name, b) for b, _ in tables])

    def _write_state(self, rows: DataFrame, name: str, tables: list, batches: int) -> None:
        self.write(rows, name)
        self._made.append(self.path(name, self.batch_id))
        self._now["state"][name] = [*tables, [self.batch_id, batches]]

    # Files

    def path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch_id={batch_id}"

    def _manifest(self, batch_id: int) -> str:
        return f"{self.root}/_batches/{batch_id}.json"

    def last_batch(self) -> int:
        """The last complete batch, or -1.

        An error of the file system is passed on: taken for an empty folder, it would make a job
        forget its state and start over.
        """
        folder, fs = self._file(f"{self.root}/_batches")
        if not fs.exists(folder):
            return -1
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0] != "."), default=-1)

    def _file(self, path: str):
        """A path and its file system, of any kind that Spark reads."""
        file = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return file, file.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        file, fs = self._file(path)
        return fs.exists(file)

    def _read_manifest(self, batch_id: int) -> dict:
        file, fs = self._file(self._manifest(batch_id))
        stream = fs.open(file)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _write_manifest(self) -> None:
        """Write under another name first, so that a manifest is never seen half written."""
        file, fs = self._file(self._manifest(self.batch_id))
        unfinished, _ = self._file(f"{self.root}/_batches/{self.batch_id}.unfinished")
        stream = fs.create(unfinished, True)
        stream.write(json.dumps(self._now).encode())
        stream.close()
        if not fs.rename(unfinished, file):
            raise OSError(f"cannot write {file}")
        self._made.append(self._manifest(self.batch_id))

    def _delete_superseded(self) -> None:
        """Delete state of this run that the last two manifests don't name, and older manifests."""
        used = {self._manifest(b) for b in (self.batch_id - 1, self.batch_id)}
        for manifest in (self._before, self._now):
            used |= {self.path(name, b) for name, tables in manifest["state"].items() for b, _ in tables}
        for path in self._made:
            if path not in used:
                file, fs = self._file(path)
                fs.delete(file, True)
        self._made = [path for path in self._made if path in used]


def run_batches(
    stream: DataFrame, work_dir: str, handler: Callable[[DataFrame, BatchStore], None], processing_time: str | None = None
) -> BatchStore:
    """Run ``handler(batch, store)`` on every micro-batch until the available input is processed.

    With ``processing_time`` (for example ``"1 minute"``) the job keeps running on that trigger
    until the store's ``query`` is stopped. Started again on the same folder, it goes on where it
    stopped.
    """
    store = BatchStore(stream.sparkSession, f"{work_dir}/tables")
    store.query = for_each_batch(
        stream, f"{work_dir}/_checkpoint", lambda batch, batch_id: store.run(batch, batch_id, handler), processing_time
    )
    return store
