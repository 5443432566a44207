"""Stored layers: Parquet tables at explicit locations, registered by name in the catalog.

The writes here are the table semantics the layers rely on, built from Spark's own
data-source writes:

* full overwrite and the append / ignore / error save modes (``write_table``);
* replacement of exactly the partitions present in a batch, keeping every other partition
  (``replace_partitions``), through a dynamic partition overwrite of the table's location;
  an empty batch changes nothing;
* additive schema growth (``add_new_columns``): new batch columns are added to the stored
  schema and older rows read NULL there;
* an audit of the whole stored table after a write (``audit_write``), with the batch size
  taken by an observation of the write itself instead of a second pass.

Partitioned writes are rebalanced on the partition columns with the ``rebalance`` hint:
each partition value is written by few tasks (few files), and adaptive execution splits a
hot partition value over several tasks instead of sending it all to one.

Scratch and layer folders live under the shared folder named by ``spark.checkpoint.dir``;
only a session in one local process may go without it.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")

# Settings for a partitioned write. The rebalance hint lets adaptive execution split a hot
# partition value over several tasks. Small shuffle partitions are merged down to the number of
# cores and no further: a batch touching many partition values is written by all cores, not by
# the one or two tasks its byte size alone would get, and no task starts without rows. Registering
# new partitions skips the per-partition file statistics (one listing per partition), and folders
# are listed in few tasks instead of one for each.
PARTITIONED_WRITE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.gatherFastStats": "false",
}


@contextmanager
def session_conf(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Set session settings for the duration of one write and restore them afterwards."""
    previous = {k: spark.conf.get(k, None) for k in overrides}
    for k, v in overrides.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Layer tables and lineage cuts must live on storage that every executor and the driver can
    reach. A session in one local process that names no folder gets a temporary one; on a
    cluster a missing setting raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="tripline-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder under the shared root for a job's own intermediate data, removed when the
    job ends or fails."""
    path = f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under ``spark.checkpoint.dir`` if it does not yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


@dataclass(frozen=True)
class Workspace:
    """A database plus a folder that hold one set of layer tables."""

    root: str
    database: str

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def new_workspace(spark: SparkSession, label: str = "tripline") -> Workspace:
    """A fresh database and folder under the shared root, for one run's layer tables."""
    tag = uuid.uuid4().hex[:12]
    root = f"{shared_root(spark)}/{label}-{tag}"
    database = f"{label}_{tag}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/_database'")
    return Workspace(root, database)


def read_table(
    spark: SparkSession,
    name: str | None = None,
    path: str | None = None,
    schema: StructType | str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a stored layer by name, or from ``path`` when the name is not registered.

    Only a missing name falls back to the location; any other catalog error is raised. A
    location read takes ``schema`` when given, so partition values keep their stored type
    (a 'yyyy-MM-dd' day stays a string instead of being inferred as a date).
    """
    if name is not None and spark.catalog.tableExists(name):
        return spark.table(name)
    if path is None:
        raise ValueError(f"table {name!r} is not registered and no location was given")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_table(
    df: DataFrame,
    name: str,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Write ``df`` as table ``name`` stored at ``path`` with a Spark save mode.

    'overwrite' creates or fully replaces the table; 'append' adds rows; 'ignore' leaves an
    existing table alone; 'error' raises when the table exists and writes nothing.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    if not partition_by:
        df.write.format(fmt).mode(mode).option("path", path).saveAsTable(name)
        return
    with session_conf(df.sparkSession, PARTITIONED_WRITE_CONF):
        (
            df.hint("rebalance", *partition_by)
            .write.format(fmt)
            .mode(mode)
            .option("path", path)
            .partitionBy(*partition_by)
            .saveAsTable(name)
        )


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write plain Parquet files (no catalog entry) with a save mode."""
    if not partition_by:
        df.write.mode(mode).parquet(path)
        return
    with session_conf(df.sparkSession, PARTITIONED_WRITE_CONF):
        df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)


def add_new_columns(spark: SparkSession, name: str, df: DataFrame) -> list[str]:
    """Add to stored table ``name`` the columns of ``df`` it lacks; returns their names.

    Rows already stored read NULL in the new columns.
    """
    stored = {f.name.lower() for f in spark.table(name).schema.fields}
    new = [f for f in df.schema.fields if f.name.lower() not in stored]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    return [f.name for f in new]


def _align_to_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Columns of ``df`` in the stored table's order, NULL where the batch lacks a column."""
    table_schema = spark.table(name).schema
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in table_schema.fields:
        if f.name.lower() in present:
            cols.append(F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    path: str,
    partition_by: Sequence[str],
    merge_schema: bool = True,
    rebalance: bool = True,
) -> None:
    """Replace in table ``name`` exactly the partitions present in ``df``; keep the others.

    The first write creates the table at ``path``. Later writes add new batch columns to
    the stored schema (``merge_schema``) and then insert into the table in dynamic
    partition-overwrite mode: only the partition folders the batch holds are deleted and
    rewritten (NULL and quoted key values included), Spark registers just those partitions
    in the catalog, and an empty batch changes nothing. The session's overwrite mode is set
    to dynamic for this one write and restored afterwards (see ``session_conf``).
    ``rebalance=False`` writes the rows as ``df`` distributes them.
    """
    if not spark.catalog.tableExists(name):
        write_table(df, name, path, "overwrite", partition_by)
        return
    if merge_schema:
        add_new_columns(spark, name, df)
    aligned = _align_to_table(spark, name, df)
    if rebalance:
        aligned = aligned.hint("rebalance", *partition_by)
    conf = {**PARTITIONED_WRITE_CONF, "spark.sql.sources.partitionOverwriteMode": "dynamic"}
    # The settings go on the session that runs the write: a streaming micro-batch runs in
    # its own copy of the session.
    with session_conf(df.sparkSession, conf):
        aligned.write.insertInto(name, overwrite=True)


def append_rows(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Add the rows of ``df`` to table ``name`` beside those already there, in whatever
    partitions they fall. Columns new to the table are added to it first."""
    add_new_columns(spark, name, df)
    with session_conf(df.sparkSession, PARTITIONED_WRITE_CONF):
        _align_to_table(spark, name, df).write.insertInto(name)


def _literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty DataFrame that Spark plans without any task."""
    return spark.range(1).limit(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields))


def drop_partitions(spark: SparkSession, name: str, specs: Sequence[Mapping[str, str]]) -> None:
    """Remove the rows of the given partitions, and the files that hold them.

    Each of ``specs`` has the values of all partition columns, or of the first ones: then every
    partition below them goes. Values that don't occur change nothing.
    """
    columns = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "static"}):
        for spec in specs:
            if not spec or columns[: len(spec)] != list(spec):
                raise ValueError(f"{list(spec)} are not the first partition columns of {name}")
            none = _no_rows(spark, spark.table(name).drop(*spec).schema)
            given = ", ".join([*(f"`{c}` = {_literal(v)}" for c, v in spec.items()), *(f"`{c}`" for c in columns[len(spec) :])])
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({given}) SELECT * FROM {{none}}", none=none)


def empty_table(spark: SparkSession, name: str) -> None:
    """Remove all rows of table ``name`` and their files; the table stays."""
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "static"}):
        none = _no_rows(spark, spark.table(name).schema)
        spark.sql(f"INSERT OVERWRITE TABLE {name} SELECT * FROM {{none}}", none=none)


def touched_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """The partition key tuples a batch will replace (NULL counts as a value)."""
    return df.select(*partition_by).distinct()


def count_table(spark: SparkSession, name: str) -> int:
    """Rows in the whole stored table."""
    return spark.table(name).agg(F.count(F.lit(1)).alias("n")).first()["n"]


@dataclass(frozen=True)
class WriteAudit:
    """Rows in a write's batch and in the whole table right after it."""

    table: str
    batch_rows: int
    table_rows: int


def observed(df: DataFrame, label: str = "batch") -> tuple[DataFrame, Observation]:
    """``df`` with an observation counting its rows as they are written (no extra pass)."""
    obs = Observation(f"{label}-{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def observed_rows(obs: Observation) -> int:
    """Rows counted by an observation once the action that carried it has run."""
    metrics = obs.get
    return int(metrics.get("rows", 0)) if metrics else 0


def audit_write(spark: SparkSession, name: str, obs: Observation) -> WriteAudit:
    """Audit after a write: the observed batch size and a count of the whole table."""
    return WriteAudit(name, observed_rows(obs), count_table(spark, name))
