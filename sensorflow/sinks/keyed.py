"""Keeping a keyed table current from a stream: latest value per key, upserted per batch.

Every writer first reduces a micro-batch to one row per key (the row with the largest order
key), so the store sees one write per key and batch, and replaying a batch writes the same.

* :class:`JdbcUpsert` merges a batch into a database table with a single atomic statement.
* :class:`HashWriter` sets the fields of a key-value hash with pipelined writes.
* :class:`KeyedLog` keeps the table as Parquet: one folder of latest rows per batch, replaced
  when a batch is replayed; the current table is the latest row per key over all batches,
  laid over a starting table.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: str, values: list[str], order: list[str]
) -> DataFrame:
    """One row per key: the values of its row with the largest ``order``.

    A grouped ``max_by`` over a struct, which Spark combines partially before the shuffle.
    """
    best = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    newest = F.max(F.struct(*[F.col(o) for o in order]))
    return df.groupBy(key).agg(best.alias("__v"), newest.alias("__o")).select(
        key, *[F.col(f"__v.{v}").alias(v) for v in values],
        *[F.col(f"__o.{o}").alias(o) for o in order],
    )


class KeyedLog:
    """A keyed table kept as per-batch Parquet folders of latest rows."""

    def __init__(self, spark: SparkSession, path: str, key: str, values: list[str],
                 order: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.values = values
        self.order = order

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch, self.key, self.values, self.order)
        latest.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def current(self) -> DataFrame:
        """The latest row per key over every written batch."""
        log = self.spark.read.parquet(self.path)
        rank = Window.partitionBy(self.key).orderBy(
            *[F.col(o).desc() for o in self.order], F.col("batch_id").desc()
        )
        return (
            log.withColumn("__r", F.row_number().over(rank)).where("__r = 1")
            .select(self.key, *self.values)
        )

    def over(self, base: DataFrame) -> DataFrame:
        """``base`` with every key of the log set to its latest values, new keys added."""
        updates = self.current()
        kept = base.join(updates.select(self.key), self.key, "left_anti")
        return kept.select(self.key, *self.values).unionByName(updates)


class JdbcUpsert:
    """Upsert batches into ``table(key, values...)`` of a JDBC database.

    Each batch is reduced to its latest row per key, written to a staging table and merged with
    one ``MERGE`` (or MySQL ``INSERT ... ON DUPLICATE KEY UPDATE``) statement, so the table
    never shows half a batch and a replayed batch leaves it unchanged. The table needs a
    primary key on ``key``.
    """

    def __init__(self, url: str, table: str, key: str, values: list[str], order: list[str],
                 user: str | None = None, password: str | None = None,
                 driver: str | None = None, dialect: str = "standard"):
        self.url = url
        self.table = table
        self.key = key
        self.values = values
        self.order = order
        self.properties = {k: v for k, v in
                           (("user", user), ("password", password), ("driver", driver)) if v}
        self.dialect = dialect

    @property
    def staging(self) -> str:
        return f"{self.table}_staging"

    def merge_statement(self) -> str:
        cols = [self.key, *self.values]
        names = ", ".join(cols)
        if self.dialect == "mysql":
            updates = ", ".join(f"{v} = VALUES({v})" for v in self.values)
            return (f"INSERT INTO {self.table} ({names}) SELECT {names} FROM {self.staging} "
                    f"ON DUPLICATE KEY UPDATE {updates}")
        sets = ", ".join(f"{v} = s.{v}" for v in self.values)
        inserted = ", ".join(f"s.{c}" for c in cols)
        return (f"MERGE INTO {self.table} t USING {self.staging} s ON t.{self.key} = s.{self.key} "
                f"WHEN MATCHED THEN UPDATE SET {sets} "
                f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({inserted})")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch, self.key, self.values, self.order)
        latest.select(self.key, *self.values).write.jdbc(
            self.url, self.staging, mode="overwrite", properties=self.properties
        )
        spark = batch.sparkSession
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k != "driver":
                props.setProperty(k, v)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        connection = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            statement = connection.createStatement()
            statement.executeUpdate(self.merge_statement())
            statement.close()
        finally:
            connection.close()


class HashWriter:
    """Set fields of hash ``name`` in a key-value store, one pipelined write per ``chunk`` fields.

    ``client_factory()`` runs on executors and returns a client with ``pipeline()`` whose
    pipelines offer ``hset(name, mapping=...)`` and ``execute()``, as Redis clients do.
    Setting the same fields again leaves the same hash, so replayed batches are harmless.
    """

    def __init__(self, client_factory: Callable[[], Any], name: str, key: str, value: str,
                 order: list[str], chunk: int = 1000):
        self.client_factory = client_factory
        self.name = name
        self.key = key
        self.value = value
        self.order = order
        self.chunk = chunk

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch, self.key, [self.value], self.order)
        factory, name, key, value, chunk = (
            self.client_factory, self.name, self.key, self.value, self.chunk
        )

        def write_partition(rows) -> None:
            client = factory()
            pipe = client.pipeline()
            pending = {}
            for row in rows:
                pending[row[key]] = row[value]
                if len(pending) >= chunk:
                    pipe.hset(name, mapping=pending)
                    pipe.execute()
                    pending = {}
            if pending:
                pipe.hset(name, mapping=pending)
                pipe.execute()

        latest.foreachPartition(write_partition)


def redis_client_factory(host: str, port: int = 6379, db: int = 0,
                         password: str | None = None) -> Callable[[], Any]:
    """A factory of Redis clients for :class:`HashWriter`; needs the ``redis`` package."""

    def make():
        import redis

        return redis.Redis(host=host, port=port, db=db, password=password)

    return make
