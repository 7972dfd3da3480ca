"""Where the jobs keep their tables.

A ``Warehouse`` is a database in the session catalog whose tables live under
one shared folder (by default a new folder inside the cluster's
``spark.checkpoint.dir``).  Tables are external: their data stays where it
was written; older copies are deleted only on request, and only those that the
same run made.  Whole-table rewrites go to a new versioned folder and are swapped in by renaming catalog entries,
so readers see either the old or the new table, never a half-written one.

Beside the tables lies a record of each one's folder and layout.  A catalog that forgets its tables
with the session gets them back from there, so a later session goes on where an earlier one ended.
"""

from __future__ import annotations

import datetime
import json
import re
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class MissingSharedFolder(RuntimeError):
    pass


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise MissingSharedFolder("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """The session runs with ``key`` set to ``value`` inside."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def brief_shuffles(spark: SparkSession):
    """Queries planned and run inside delete their shuffle files as soon as they end.

    By default the files stay until the driver happens to collect garbage, so a job of many steps
    holds those of all its steps at once.  Meant for steps whose result is written out.
    """
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def hash_joins(spark: SparkSession):
    """Joins run inside look up the smaller side in a hash table instead of sorting both sides.

    Spark decides this for each join once both sides are shuffled, and only if no part of the smaller
    side exceeds this size; larger ones are sorted as before, so memory stays bounded.
    """
    return setting(spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64MB")


def delete_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


_checkpoints: list[list[str]] = []


@contextmanager
def working_files(spark: SparkSession) -> Iterator[None]:
    """What ``materialize`` writes inside is deleted at the end; what reads it has to be done by then."""
    _checkpoints.append([])
    try:
        yield
    finally:
        for folder in _checkpoints.pop():
            delete_folder(spark, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder and cut its lineage (a reliable checkpoint).

    Used for results that later steps read several times, so their whole
    upstream plan is not recomputed for each reader.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_folder(df.sparkSession)}/winback-checkpoints")
    with brief_shuffles(df.sparkSession), hash_joins(df.sparkSession):
        done = df.select("*").checkpoint(eager=True)
    if _checkpoints:
        _checkpoints[-1].append(done._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get())
    return done


# Writer tasks per core for partitioned writes; each task writes its hash share of the partitions.
WRITERS_PER_CORE = 8


def _database(folder: str) -> str:
    return f"winback_{folder.replace('-', '_')}"


def _token() -> str:
    return uuid.uuid4().hex[:12]


class Warehouse:
    """Catalog database plus folder holding the lifecycle tables."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._written: list[str] = []
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_catalog'")

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """The warehouse that an earlier session left under ``root``, with all its tables."""
        warehouse = cls(spark, root, _database(root.rstrip("/").rsplit("/", 1)[-1]))
        for record in warehouse._records():
            if not warehouse.exists(record["table"]):
                warehouse._attach(record)
        return warehouse

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "lifecycle") -> "Warehouse":
        """A new, empty warehouse in its own folder under the shared folder."""
        token = _token()
        safe = re.sub(r"[^a-z0-9_]", "_", label.lower())
        return cls(spark, f"{shared_folder(spark)}/winback/{safe}-{token}", _database(f"{safe}-{token}"))

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def new_location(self, table: str) -> str:
        """A folder for a new copy of a table."""
        self._written.append(f"{self.root}/{table}/v-{_token()}")
        return self._written[-1]

    def delete_older_copies(self) -> None:
        """Delete the copies of tables that this object wrote and has since replaced."""
        live = {r["location"].rstrip("/").rsplit("/", 1)[-1] for r in self._records()}
        for folder in [f for f in self._written if f.rsplit("/", 1)[-1] not in live]:
            delete_folder(self.spark, folder)
            self._written.remove(folder)

    # Records of the tables -----------------------------------------------------------------------

    def _records(self) -> list[dict]:
        """The latest record of each table; earlier ones stay beside it."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_records/*.json")
        fs = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration())
        files = sorted(str(f.getPath()) for f in fs.globStatus(pattern) or [])
        lines = self.spark.read.text(files, wholetext=True).select(F.input_file_name().alias("file"), "value").collect() if files else []
        return list({(r := json.loads(line.value))["table"]: r for line in sorted(lines)}.values())

    def record(self, table: str, partition_by: Sequence[str] = (), buckets: int | None = None, cluster_by: str | None = None) -> None:
        """Note where a table lies, so that a later session finds it."""
        location = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").where("col_name = 'Location'").first()[1]
        schema = self.table(table).schema.json()
        note = {"table": table, "location": location, "schema": schema, "partition_by": list(partition_by), "buckets": buckets, "cluster_by": cluster_by}
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_records/{time.time_ns():020d}-{_token()}.json")
        out = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(path, False)
        out.write(json.dumps(note).encode())
        out.close()

    def _attach(self, record: dict) -> None:
        columns = StructType.fromJson(json.loads(record["schema"]))
        declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
        parts = ", ".join(f"`{c}`" for c in record["partition_by"])
        layout = f"PARTITIONED BY ({parts})" if parts else ""
        self.spark.sql(f"CREATE TABLE {self.name(record['table'])} ({declared}) USING parquet {layout} LOCATION '{record['location']}'")
        if parts:
            self.spark.catalog.recoverPartitions(f"{self.database}.{record['table']}")
        if record["buckets"]:
            self._note_buckets(record["table"], record["buckets"], record["cluster_by"])

    def _note_buckets(self, table: str, buckets: int, cluster_by: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ('winback.buckets' = '{buckets}', 'winback.cluster_by' = '{cluster_by}')")

    # Partitioned tables --------------------------------------------------------------------------

    def create_partitioned(self, table: str, df: DataFrame, partition_cols: Sequence[str]) -> None:
        """Declare an empty external table partitioned by ``partition_cols`` (if it does not exist)."""
        if self.exists(table):
            return
        (
            df.limit(0)
            .write.partitionBy(*partition_cols)
            .option("path", f"{self.root}/{table}/data")
            .saveAsTable(self.name(table))
        )
        self.record(table, partition_cols)

    def overwrite_partitions(self, table: str, df: DataFrame, partition_cols: Sequence[str]) -> None:
        """Replace exactly the partitions present in ``df``; all others stay as they are.

        Rows are clustered by partition first, so a partition is written as one file by one task,
        or by several if it is large.
        """
        self.create_partitioned(table, df, partition_cols)
        self._insert(table, df, partition_cols)

    def _insert(self, table: str, df: DataFrame, partition_cols: Sequence[str]) -> None:
        ordered = df.hint("rebalance", self.writer_tasks(), *partition_cols).select(*self.table(table).columns)
        # Large shuffle partitions are split at the advisory size; small ones must not be merged,
        # or one task would write most partition files, one after another.
        with setting(df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"), hash_joins(df.sparkSession):
            insert_overwriting_partitions(ordered, self.name(table))

    def writer_tasks(self) -> int:
        """Tasks writing a partitioned table: several per core.

        Each writes its hash share of the partitions.
        """
        cores = max(self.spark.sparkContext.defaultParallelism, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        return cores * WRITERS_PER_CORE

    def partitions(self, table: str, partition_cols: Sequence[str], types: Sequence[str]) -> DataFrame:
        """Partition values of a table, from the catalog (no data is read)."""
        parts = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}")
        cols = []
        for c, t in zip(partition_cols, types):
            value = F.regexp_extract("partition", f"(?:^|/){c}=([^/]*)", 1)
            cols.append(F.url_decode(value).cast(t).alias(c))
        return parts.select(*cols)

    def empty_partitions(self, table: str, specs: Sequence[dict]) -> None:
        """Replace partitions by nothing, so that later sessions do not find their rows either."""
        for spec in specs:
            rest = [f"CAST(NULL AS {f.dataType.simpleString()})" for f in self.table(table).schema if f.name not in spec]
            inner = ", ".join(f"{k} = {_sql_literal(v)}" for k, v in spec.items())
            nothing = f"SELECT {', '.join(rest)} WHERE false"
            with setting(self.spark, "spark.sql.sources.partitionOverwriteMode", "static"):
                self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION ({inner}) {nothing}")

    def drop_partitions(self, table: str, specs: Sequence[dict]) -> None:
        """Remove partitions from the table's view; with external tables no file is deleted."""
        if not specs:
            return
        clauses = []
        for spec in specs:
            inner = ", ".join(f"{k} = {_sql_literal(v)}" for k, v in spec.items())
            clauses.append(f"PARTITION ({inner})")
        self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS " + ", ".join(clauses))

    # Whole-table replacement ---------------------------------------------------------------------

    def clustered(self, df: DataFrame, cluster_by: str, sort_by: Sequence[str], buckets: int | None) -> DataFrame:
        """Rows hash-clustered on ``cluster_by`` with a ``<col>_bucket`` column, sorted in each bucket.

        ``hash(col) mod n`` is exactly Spark's hash partitioning with ``n``
        partitions, so after the repartition each task holds one bucket and
        writes it as one sorted file.
        """
        n = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        bucket = f"{cluster_by}_bucket"
        return (
            df.repartition(n, cluster_by)
            .withColumn(bucket, F.pmod(F.hash(cluster_by), F.lit(n)))
            .sortWithinPartitions(*sort_by)
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        cluster_by: str | None = None,
        sort_by: Sequence[str] = (),
        buckets: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write ``df`` as a uniquely named staging table, then swap it in for ``table``.

        The old table keeps serving readers until the staging copy is
        complete; if the final rename fails the old table is put back.  With
        ``cluster_by`` the table is partitioned by a hash bucket of that
        column (one file per bucket, sorted by ``sort_by``), which lets later
        upserts rewrite only the buckets they touch.
        """
        staging = f"{table}__staging_{_token()}"
        writer = df.write
        n = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if cluster_by is not None:
            writer = self.clustered(df, cluster_by, sort_by, n).write.partitionBy(f"{cluster_by}_bucket")
        elif partition_by:
            # Declare the empty partitioned table, then insert: partitions are registered as they
            # are written instead of by listing every partition folder afterwards.
            df.limit(0).write.partitionBy(*partition_by).option("path", self.new_location(table)).saveAsTable(
                self.name(staging)
            )
            self._insert(staging, df, partition_by)
            self.swap(table, staging)
            self.record(table, partition_by)
            return
        with hash_joins(df.sparkSession):
            writer.option("path", self.new_location(table)).saveAsTable(self.name(staging))
        if cluster_by is not None:
            self._note_buckets(staging, n, cluster_by)
        self.swap(table, staging)
        if cluster_by is not None:
            self.record(table, [f"{cluster_by}_bucket"], n, cluster_by)
        else:
            self.record(table)

    def bucket_count(self, table: str) -> int:
        """Number of hash buckets a clustered table was written with."""
        props = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()}
        return int(props["winback.buckets"])

    def swap(self, table: str, staging: str) -> None:
        old = f"{table}__old_{_token()}"
        had_old = self.exists(table)
        if had_old:
            self.spark.sql(f"ALTER TABLE {self.name(table)} RENAME TO {self.name(old)}")
        try:
            self.spark.sql(f"ALTER TABLE {self.name(staging)} RENAME TO {self.name(table)}")
        except Exception:
            if had_old:
                self.spark.sql(f"ALTER TABLE {self.name(old)} RENAME TO {self.name(table)}")
            raise
        if had_old:
            # External table: only the catalog entry goes; the old files stay for rollback.
            self.spark.sql(f"DROP TABLE {self.name(old)}")


def insert_overwriting_partitions(df: DataFrame, table: str) -> None:
    """Insert ``df`` into ``table``, replacing only the partitions that ``df`` holds.

    The mode is set on the session that owns ``df``: streaming micro-batches
    run on their own copy of the session.
    """
    with setting(df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        df.write.insertInto(table, overwrite=True)


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, datetime.date):
        return f"DATE'{v.isoformat()}'"
    if isinstance(v, (int, float)):
        return str(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"
