"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes holds inserted documents (``sign`` 1) and deleted ones with their old text
(``sign`` -1); a revised document is both. Each batch adds one row of signed sums per group to
an append-only log, so the totals are plain sums and no document is read twice.

Commits are idempotent. Log rows name their batch, the attempt that wrote them, when it began and
how many rows it writes; the totals use the first complete attempt of each batch. So a batch may be
committed again after any failure, attempts cut short count for nothing, and a complete batch stays
as it is whatever is committed under its name later.
"""

from __future__ import annotations

import base64
import re
import time
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUPS = ("source", "lang", "tokenizer_version")
#: How the public byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOG = "source string, lang string, tokenizer_version string, n_docs long, n_tokens long, batch string, attempt string, began double, log_rows long"
#: Blanks beyond this number are encoded apart; the encoder's search for their end would run out of stack.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
_encodings: dict = {}


def encoding(path: str):
    """The byte-pair encoding of a ranks file, loaded once in each process."""
    if path not in _encodings:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encodings[path] = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _encodings[path]


def token_number(path: str, text: str) -> int:
    """Tokens of a text, however many blanks stand in a row.

    A run of blanks is one piece, without its last blank where more text follows.
    """
    ranks, total, at = encoding(path), 0, 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        total += len(ranks.encode_ordinary(text[at : run.start()])) + len(ranks._encode_single_piece(text[run.start() : end]))
        at = end
    return total + len(ranks.encode_ordinary(text[at:]))


def signed_sums(changes: DataFrame, ranks: str, version: str) -> DataFrame:
    """Sums of signed document and token numbers for each group of ``changes`` (text, source, lang, sign).

    NULL sources and languages are groups of their own; a NULL text has no tokens. Repeated rows
    count as often as they occur.
    """

    def run(batches):
        for batch in batches:
            tokens = [token_number(ranks, t) if t else 0 for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("source"), batch.column("lang"), batch.column("sign"), pa.array(tokens, pa.int64())], ["source", "lang", "sign", "tokens"])

    counted = changes.select("text", F.col("source").cast("string"), F.col("lang").cast("string"), F.col("sign").cast("long")).mapInArrow(
        run, "source string, lang string, sign long, tokens long")
    return counted.groupBy("source", "lang", F.lit(version).alias("tokenizer_version")).agg(
        F.sum("sign").alias("n_docs"), F.sum(F.col("sign") * F.col("tokens")).alias("n_tokens"))


class Rollup:
    """Token totals stored in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        spark.createDataFrame([], LOG).write.mode("append").parquet(path)

    def _complete(self, log: DataFrame) -> DataFrame:
        """The first complete attempt of each batch."""
        whole = log.groupBy("batch", "attempt", "began", "log_rows").count().where("count = log_rows")
        return whole.groupBy("batch").agg(F.min(F.struct("began", "attempt")).alias("first")).select("batch", "first.attempt")

    def commit(self, batch: str, changes: DataFrame, ranks: str, version: str) -> None:
        """Add a batch of changes; a batch of this name that is complete already stays as it is, and
        ``changes`` aren't even read."""
        began = time.time()
        if self._complete(self.spark.read.schema(LOG).parquet(self.path).where(F.col("batch") == batch)).count():
            return
        sums = signed_sums(changes, ranks, version).persist()
        own = sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex), "began": F.lit(began), "log_rows": F.lit(sums.count()).cast("long")})
        own.write.mode("append").parquet(self.path)
        sums.unpersist()

    def totals(self) -> DataFrame:
        """Documents and tokens in each group, over all complete batches; emptied groups are left out."""
        log = self.spark.read.schema(LOG).parquet(self.path)
        complete = self._complete(log)
        return log.join(complete, ["batch", "attempt"]).groupBy(*GROUPS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs != 0 or n_tokens != 0")
