"""A uniform shuffle of records that never fit in memory together, cut into equal shards.

The shuffle takes two passes. The first scatters records over buckets of bounded size by a seeded
hash; the second reads one bucket at a time, puts it in random order (Fisher-Yates) and writes it.
All buckets one after another are a random order of all records, and a shard is an equal stretch
of it. Records are written once; which stretch a shard covers follows from the buckets' row counts.

A record's hash covers all of its columns, its task and how many equal records came before it in
that task. So equal records spread over all buckets, and a task that runs again sends every record
where it went before, in whatever order it reads them.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from tripline.llm.tokens import mixed

BUCKET_BYTES = 32 << 20
#: Most buckets whose row counts (a few bytes each) are sent to all tasks at once.
BROADCAST_BUCKETS = 1 << 20


def write_shuffled(docs: DataFrame, path: str, text: str = "text", seed: int = 0, size: int = BUCKET_BYTES) -> None:
    """Write all rows of ``docs`` to ``path`` as (bucket, place, row), in random order by bucket and place.

    ``row`` holds the columns of ``docs``, whatever their names and NULLs. A bucket takes about
    ``size`` bytes of text; a single longer text is a record all the same. Equal input in equal
    partitions gives an equal order for each ``seed``. An empty table writes no rows.
    """
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    buckets, salt = -(-total // size) or 1, np.uint64(seed)

    def scatter(batches):
        task, seen = np.uint64(TaskContext.get().partitionId()), Counter()
        for batch in batches:
            copies = np.zeros(batch.num_rows, np.uint64)
            for i, key in enumerate(batch.column("key").to_pylist()):
                copies[i] = seen[key]
                seen[key] += 1
            keys = batch.column("key").to_numpy().view(np.uint64)
            order = mixed(keys ^ mixed(copies ^ mixed(task ^ mixed(np.full(1, salt)))))
            bucket = (order % np.uint64(buckets)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(order.view(np.int64)), batch.column("row")], ["bucket", "place", "row"])

    def shuffle(group: pa.Table) -> pa.Table:
        bucket = group.column("bucket")[0].as_py()
        start = np.argsort(group.column("place").to_numpy(), kind="stable")
        rows = group.column("row").take(start[np.random.default_rng([seed, bucket]).permutation(len(start))])
        return pa.table({"bucket": group.column("bucket"), "place": np.arange(len(start)), "row": rows})

    row = StructField("row", docs.schema, False)
    schema = StructType([StructField("bucket", LongType()), StructField("place", LongType()), row])
    keyed = docs.select(F.xxhash64(*[docs[f"`{c}`"] for c in docs.columns]).alias("key"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    keyed.mapInArrow(scatter, schema).groupBy("bucket").applyInArrow(shuffle, schema).write.parquet(path)


def read_shards(spark: SparkSession, path: str, shards: int) -> DataFrame:
    """All records written to ``path`` as (shard, slot, row), in ``shards`` shards from 0.

    Sizes differ by one row at most; slots count from 0 without gaps. Fewer rows than shards leave
    some shards empty.
    """
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    # One row for each bucket: a running sum in one task stays small.
    before = F.sum("rows").over(Window.orderBy("bucket")) - F.col("rows")
    starts = sizes.select("bucket", before.alias("before"), F.sum("rows").over(Window.partitionBy()).alias("total"))
    if sizes.count() <= BROADCAST_BUCKETS:
        starts = F.broadcast(starts)
    at = stored.join(starts, "bucket").withColumn("at", F.col("before") + F.col("place"))
    numbered = at.withColumn("shard", F.expr(f"((at + 1) * {shards} - 1) div total"))
    return numbered.select(F.col("shard").cast("int"), F.expr(f"at - shard * total div {shards}").alias("slot"), "row")
