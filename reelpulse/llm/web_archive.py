"""A content-addressed archive of web pages as WARC records.

Payloads repeat across records: mirrors, error pages, templates.  The archive
stores each payload once, under its SHA-256 digest, and the exact header of
every record apart.  Reading joins the two into the original records.  Equal
payloads are told by their whole content when they are written, and a payload
that no longer matches its digest stops the read.

Two Parquet tables make an archive: ``payloads`` (``digest``, ``payload``,
``response_id``, ``copies``) and ``headers`` (``record_id``, ``header``,
``digest``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.session import run_folder

#: Ends a record of a WARC file.
RECORD_END = "\r\n\r\n"
#: Profile of a record that repeats an earlier payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Digits of base 32 as ``conv`` writes them, and as digests are written.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
DIGEST_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: A payload that more than one in so many records have is spread over tasks.
HOT_SHARE = 1000


def base32_sha1(data: Column) -> Column:
    """SHA-1 in base 32: five hexadecimal digits at a time are four of base 32."""
    digest = F.sha1(data)
    digits = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*digits), CONV_DIGITS, DIGEST_DIGITS)


def _header(captured: Column) -> Column:
    """The exact header of a page's record, from ``page_id``, ``url`` and its payload's columns."""
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def name(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))

    response = F.col("page_id").eqNullSafe(F.col("response_id"))
    address = F.regexp_replace("url", r"[\r\n]+", " ")  # a line break would end the header line
    refers = F.concat(line("WARC-Refers-To", name("response_id")), line("WARC-Profile", F.lit(SAME_PAYLOAD)))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(response, "response").otherwise("revisit")),
        line("WARC-Record-ID", name("page_id")),
        line("WARC-Date", F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", address), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(response, "").otherwise(refers),
        line("Content-Length", F.when(response, F.col("length")).otherwise(0).cast("string")),
        F.lit("\r\n"))


def _with_payloads(rows: DataFrame, payloads: DataFrame, key: str) -> DataFrame:
    """``rows`` joined to ``payloads`` by ``digest``, frequent ones dealt to several tasks by ``key``."""
    total = payloads.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    parts = (1 + F.floor(F.col("copies") * HOT_SHARE / F.lit(total + 1))).cast("int")
    # At most HOT_SHARE payloads can have more than that share of the records.
    hot = payloads.select("digest", parts.alias("parts")).filter("parts > 1")
    dealt = (rows.join(F.broadcast(hot), "digest", "left")
             .withColumn("part", F.coalesce(F.pmod(F.xxhash64(key), F.col("parts")), F.lit(0)).cast("int")).drop("parts"))
    spread = payloads.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.join(spread, ["digest", "part"]).drop("part")


def write_archive(pages: DataFrame, folder: str, captured: Column | None = None) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to the new folder ``folder``.

    Of pages with equal payloads, empty ones too, the one with the largest id
    is a response; the others revisit it.  A null ``html`` is an empty
    payload; without a ``url`` the header has no such line.  Rows that repeat
    an id have a record each; a null id counts as smaller than all others.
    Texts of any length are stored whole.  Other columns are ignored, and an
    empty table makes an empty archive.  ``captured`` is the time in the
    headers: by default that of the run.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    (rows.groupBy("digest", "payload").agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))
    payloads = (pages.sparkSession.read.parquet(f"{folder}/payloads")
                .select("digest", "response_id", "copies", base32_sha1(F.col("payload")).alias("sha1"),
                        F.octet_length("payload").alias("length")))
    header = _header(F.current_timestamp() if captured is None else captured)
    (_with_payloads(rows.select("page_id", "url", "digest"), payloads, "page_id")
     .select(F.col("page_id").alias("record_id"), header.alias("header"), "digest")
     .write.option("compression", "zstd").parquet(f"{folder}/headers"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: ``record_id``, ``header`` and the whole ``payload``, of revisits too."""
    intact = F.sha2("payload", 256) == F.col("digest")
    broken = F.raise_error(F.concat(F.lit("payload does not match its digest "), F.col("digest")))
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest", "copies", F.when(intact, F.col("payload")).otherwise(broken.cast("binary")).alias("payload"))
    return (_with_payloads(spark.read.parquet(f"{folder}/headers"), payloads, "record_id")
            .select("record_id", "header", "payload"))


def header_field(name: str) -> Column:
    """The value of a field of ``header``; null if it has none."""
    found = F.regexp_extract("header", rf"(?md)^{name}: ([^\r\n]*)\r$", 1)
    return F.nullif(found, F.lit(""))


def export_files(records: DataFrame, folder: str) -> None:
    """Write ``records`` as WARC files, compressed with gzip; revisits have no block of their own."""
    block = F.when(header_field("WARC-Type") == "revisit", "").otherwise(F.col("payload").cast("string"))
    (records.select(F.concat("header", block).alias("record"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to an archive and read back: what each record is and what it holds."""
    folder = run_folder(spark, "web_archive")
    write_archive(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"), folder)
    page = r"^<urn:page:(-?\d+)>$"
    return read_archive(spark, folder).select(
        F.col("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.regexp_replace(header_field("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        F.nullif(F.regexp_extract(header_field("WARC-Refers-To"), page, 1), F.lit("")).cast("long").alias("refers_to"))
