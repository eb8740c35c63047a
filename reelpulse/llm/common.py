"""What the document operators share: the table scan and word expressions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.session import remove_own_folder, run_folder

#: A word is a run of characters other than space, tab and the line breaks.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def byte_length(text: Column) -> Column:
    """UTF-8 bytes of a text; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


#: A table of at most this many short rows may be sent to every task.
BROADCAST_ROWS = 100_000


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a materialised table of short rows for broadcast if it has at most ``rows``."""
    return F.broadcast(table) if table.count() <= rows else table


#: For each open ``removed_after`` block, the folders that ``stored`` wrote in it.
_WRITTEN: list[list[str]] = []


def stored(table: DataFrame) -> DataFrame:
    """The table as written to the shared folder and read back.

    For loops: the plan starts afresh, with the size of the files as its
    statistics, and the columns are compressed.
    """
    path = run_folder(table.sparkSession, "stored")
    if _WRITTEN:
        _WRITTEN[-1].append(path)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def removed_after(spark: SparkSession) -> Iterator[None]:
    """Remove what ``stored`` writes in this block when it ends.

    What leaves the block must be written out by then, as a checkpoint is.
    """
    _WRITTEN.append([])
    try:
        yield
    finally:
        for path in _WRITTEN.pop():
            remove_own_folder(spark, path)
