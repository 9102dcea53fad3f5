"""What the text operators share: readers, saved tables, sized joins and label samples."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.session import fresh_dir

# Rows of a slim table (ids, hashes, a few numbers) that may be sent to every executor.
BROADCAST_ROWS = 1_000_000
# Rows that an Arrow batch of texts has at most; Spark's own default suits rows of a few numbers.
BATCH_ROWS = 1_000
ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir``, stored as ``<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Folders that ``saved`` made inside each open ``scratch_tables`` block.
_scratch: list[list[str]] = []


def saved(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that survive lost executors, instead of
    repeating the work that led to them.
    """
    path = fresh_dir(df.sparkSession, kind)
    if _scratch:
        _scratch[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``saved`` makes inside this block when it ends.

    What is computed from them has to be written by then, to a table of its own.
    """
    _scratch.append([])
    try:
        yield
    finally:
        for path in _scratch.pop():
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def small_batches(spark: SparkSession) -> None:
    """Lower the session's rows per Arrow batch to ``BATCH_ROWS``, so that batches of texts stay small.

    Executors and their Python workers hold a batch several times over.  The
    setting stays, because results are computed later; a lower one is kept.
    """
    if not 0 < int(spark.conf.get(ROWS_PER_BATCH)) <= BATCH_ROWS:
        spark.conf.set(ROWS_PER_BATCH, BATCH_ROWS)


def sized(slim: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved slim table for a broadcast join if it has at most ``max_rows`` rows.

    A larger one is returned as it is, and Spark joins it by a shuffle.
    """
    return F.broadcast(slim) if slim.count() <= max_rows else slim


def set_aside(rows: DataFrame, needed: Iterable[str], replaced: Iterable[str] = ()) -> tuple[DataFrame, dict[str, Column]]:
    """The ``needed`` columns next to all columns under numbered names, and what restores each of those at the end.

    An operator can then add columns of any other name without touching its caller's.
    Columns in ``replaced`` are left out, because the operator returns its own.
    """
    kept = [c for c in rows.columns if c not in set(replaced)]
    return (rows.select(*needed, *[F.col(f"`{c}`").alias(f"kept {k}") for k, c in enumerate(kept)]),
            {c: F.col(f"`kept {k}`").alias(c) for k, c in enumerate(kept)})


def values(batch: pa.Array, rows: int = 500) -> Iterator:
    """The batch's values as Python objects, a small part at a time to hold few of them."""
    for at in range(0, len(batch), rows):
        yield from batch.slice(at, rows).to_pylist()
    pa.default_memory_pool().release_unused()


def id_remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id's decimal text modulo ``divisor``; a missing id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % divisor


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Texts of at most ``per_class`` labelled documents of each class, as ``doc_id, text, label``.

    Documents are drawn by a hash of their id, so the draw is repeatable and
    spread over the corpus.  A document labelled more than once has its
    highest label; rows without an id, a text or a label are left out.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    drawn = [known.where(F.col("label") == value)
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    return (documents.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id"))
