"""Exact duplicates, found by combining equal texts in three skew-safe steps.

Equal texts are first combined inside each task, then inside salted digest
groups, then across salts.  The text itself is a grouping key in every step,
so two texts are one group only when they are identical.  No task ever holds
the members of a group: it holds one row per distinct text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.common import documents

#: Groups a digest's copies are dealt to before the salt winners meet.
SALTS = 16


def exact_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per document with its group of equal texts.

    Returns ``doc_id``, ``keep_id`` (the largest id of the group),
    ``group_size``, ``kept`` and ``text_sha256``.  A null text counts as the
    empty text.  Rows that repeat an id each count towards the group and are
    each returned; a null id is never the one that stays unless the whole
    group has none, and then every row of it is kept.  Other columns are
    ignored.  An empty table gives an empty result.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.sha2("text", 256))
    salted = (rows.groupBy("digest", "text", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("members")))
    groups = (salted.groupBy("digest", "text")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("members").alias("group_size"))
              .select("digest", "keep_id", "group_size"))
    return (rows.select("doc_id", "digest").join(groups, "digest")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_groups(documents(spark, data_dir))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
