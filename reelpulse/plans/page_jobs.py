"""Jobs over stored box-office pages: titles, facts, credits, typed
summaries and weekly charts, the title index built from listing pages,
request resolution and JSON exports.

Each job selects its pages by URL and status first (pushed to the scan),
parses them in the same stage, and keeps the latest fetch per URL where it
asks for one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.operators import analytics as an
from reelpulse.operators import pages as pg
from reelpulse.plans import flagship as fl
from reelpulse.session import run_folder
from reelpulse.sources.tables import load


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "boxoffice_pages")


def listing_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = pg.ok_pages(_pages(spark, data_dir), "listing").select("page_id", "url", "html",
                                                                      "kind")
    return pg.parts(listing)


def title_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film link on stored listing pages, with its title id and name."""
    return pg.title_links(listing_parts(spark, data_dir))


def title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title id to display name from all listing pages; the last link wins."""
    return pg.title_index(title_links(spark, data_dir))


def count_title_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of film links on listing pages, repeats and bad ids included."""
    return title_links(spark, data_dir).agg(F.count("*").alias("links"))


def listing_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages each listing page's pager claims, read from its last page link.

    Null for a page that cannot be parsed: its pager is unknown.
    """
    count = F.when(F.col("error").isNull(), pg.pager_count(F.col("hrefs")))
    return listing_parts(spark, data_dir).select("page_id", "url", count.alias("n_pages"))


def listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing URLs each index bucket should hold but the page store lacks."""
    counts = listing_page_counts(spark, data_dir)
    bucket = F.regexp_extract("url", r"alphabetical\.htm\?letter=([^&]+)&p=\.htm$", 1)
    firsts = (counts.where(bucket.rlike("^(NUM|[A-Z])$"))
              .groupBy(bucket.alias("bucket")).agg(F.max("n_pages").alias("n_pages")))
    stored = _pages(spark, data_dir).select("url").distinct()
    return pg.expected_listing_urls(firsts).join(stored, "url", "left_anti") \
        .select("bucket", "page_no", "url")


def detail_parts(spark: SparkSession, data_dir: str, kind: str, latest: bool) -> DataFrame:
    pages = pg.ok_pages(_pages(spark, data_dir), kind).select("page_id", "url", "fetched_at",
                                                              "html", "kind")
    if latest:
        return pg.parts(pages).join(pg.latest_per_url(pages), "page_id", "left_semi")
    return pg.parts(pages)


def page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film title of every stored summary and weekly page."""
    both = (detail_parts(spark, data_dir, "summary", latest=False).select("page_id", "kind", "title")
            .unionByName(detail_parts(spark, data_dir, "weekly", latest=False)
                         .select("page_id", "kind", "title")))
    return pg.page_titles(both)


def summary_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw key-value facts of each summary page, before typing."""
    return pg.fact_rows(detail_parts(spark, data_dir, "summary", latest=False))


def snake_case_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw fact key with its snake-case column name and noise flag."""
    keys = summary_facts(spark, data_dir).select("fact_key").distinct()
    return keys.select("fact_key", pg.snake_case(F.col("fact_key")).alias("snake"),
                       pg.noise_key(F.col("fact_key")).alias("noise"))


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited people per role from each summary page, in page order."""
    return pg.credits(detail_parts(spark, data_dir, "summary", latest=False))


def clean_page_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages stripped of formatting, scripts, images, banners and
    navigation: listing pages by the listing profile, others by the detail one."""
    pages = (_pages(spark, data_dir)
             .select("page_id", "html",
                     F.when(pg.is_listing(F.col("url")), F.lit("listing"))
                     .otherwise(F.lit("clean")).alias("kind")))
    cleaned = pg.parts(pages, with_clean=True)
    return cleaned.select("page_id",
                          F.when(F.col("kind") == "listing", F.lit("listing"))
                          .otherwise(F.lit("detail")).alias("profile"),
                          "clean_html")


def indexed_summary_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure of the latest summary page of every indexed title."""
    urls = title_index(spark, data_dir).select(pg.summary_url(F.col("title_id")).alias("url"))
    return detail_parts(spark, data_dir, "summary", latest=True).join(urls, "url", "left_semi")


def box_office_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed summary per indexed title, from its latest stored summary page."""
    return pg.typed_summaries(indexed_summary_parts(spark, data_dir)).select(*pg.SUMMARY_COLUMNS)


def box_office_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed weekly chart rows of every stored weekly page (latest fetch)."""
    return pg.weekly_rows(detail_parts(spark, data_dir, "weekly", latest=True)) \
        .select(*pg.WEEKLY_COLUMNS)


def box_office_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten films with the highest worldwide gross."""
    rows = box_office_summaries(spark, data_dir).where(F.col("worldwide").isNotNull())
    # Each task keeps its own ten best before they are merged (take-ordered),
    # so only ten rows are ranked in the end.
    top = rows.orderBy(F.desc("worldwide"), F.asc("title_id")).limit(10)
    rank = F.row_number().over(Window.orderBy(F.desc("worldwide"), F.asc("title_id")))
    return top.select(rank.cast("int").alias("rank"), "title_id", "title", "worldwide",
                      "domestic")


def budget_multiple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worldwide gross as a multiple of production budget."""
    rows = box_office_summaries(spark, data_dir)
    multiple = F.when(F.col("production_budget") != 0,
                      F.col("worldwide") / F.col("production_budget"))
    return rows.select("title_id", "production_budget", "worldwide", multiple.alias("multiple"))


def distributor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films and total domestic gross per distributor."""
    return (box_office_summaries(spark, data_dir).groupBy("distributor")
            .agg(F.count("*").alias("films"), F.sum("domestic").alias("domestic_total")))


def weekly_chart_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: week numbers run 1..n in date order, and gross to date is the
    running sum of weekly gross."""
    rows = box_office_weekly(spark, data_dir)
    by_week = Window.partitionBy("title_id").orderBy(F.col("week").asc_nulls_last(),
                                                     F.col("week_number").asc_nulls_last())
    upto = (Window.partitionBy("title_id").orderBy(F.col("week").asc_nulls_last())
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    checked = rows.select(
        "title_id",
        (F.coalesce(F.col("week_number") == F.row_number().over(by_week), F.lit(False)))
        .alias("_in_order"),
        F.col("gross_to_date").alias("_gtd"), F.col("week").alias("_week"),
        F.sum("gross").over(upto).alias("_running"),
        F.count_if(F.col("gross").isNull()).over(upto).alias("_null_gross"))
    mismatch = (F.col("_gtd").isNotNull() & F.col("_week").isNotNull()
                & (F.col("_null_gross") == 0) & (F.col("_gtd") != F.col("_running")))
    return (checked.groupBy("title_id")
            .agg(F.count("*").alias("weeks"), F.bool_and("_in_order").alias("numbering_ok"),
                 F.count_if(mismatch).alias("mismatched_rows")))


def resolve_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page lookup resolved by URL or title id: ok, invalid or missing."""
    return pg.resolve_requests(load(spark, data_dir, "page_requests"),
                               title_index(spark, data_dir), _pages(spark, data_dir))


def summaries_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed summary for each request resolving to a stored summary page."""
    ok = (resolve_page_requests(spark, data_dir)
          .where((F.col("status") == "ok") & ~F.col("url").contains("page=weekly"))
          .select("request_id", pg.url_title_id(F.col("url")).alias("title_id")))
    return (ok.join(box_office_summaries(spark, data_dir), "title_id", "left")
            .select("request_id", "title_id", "title", "worldwide", "release_date", "error"))


def weekly_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed weekly rows for each request resolving to a stored weekly page."""
    ok = (resolve_page_requests(spark, data_dir)
          .where((F.col("status") == "ok") & F.col("url").contains("page=weekly"))
          .select("request_id", pg.url_title_id(F.col("url")).alias("title_id")))
    return (ok.join(box_office_weekly(spark, data_dir), "title_id")
            .select("request_id", "title_id", "week_number", "week", "gross", "gross_to_date"))


def export_summaries_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed summary as a JSON document with sorted keys and explicit nulls."""
    rows = box_office_summaries(spark, data_dir)
    docs = rows.select("title_id", pg.sorted_json(rows, pg.SUMMARY_COLUMNS).alias("doc"))
    path = f"{run_folder(spark, 'export_summaries_json')}/summaries"
    docs.write.mode("overwrite").json(path)
    return spark.read.schema("title_id STRING, doc STRING").json(path)


def export_weekly_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per weekly page: its rows as a week-ordered list."""
    weekly = pg.weekly_rows(detail_parts(spark, data_dir, "weekly", latest=True), keep_empty=True)
    docs = pg.weeks_document(weekly)
    out = docs.select("title_id", F.size("weeks").cast("int").alias("n_weeks"),
                      F.to_json(F.struct("title_id", "weeks"),
                                {"ignoreNullFields": "false"}).alias("doc"))
    path = f"{run_folder(spark, 'export_weekly_json')}/weekly"
    out.write.mode("overwrite").json(path)
    return spark.read.schema("title_id STRING, n_weeks INT, doc STRING").json(path)


def gross_vs_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly gross beside the posts naming the same film that week."""
    rows = pg.weekly_rows(detail_parts(spark, data_dir, "weekly", latest=True))
    weekly = (rows.where(F.col("week").isNotNull() & F.col("title").isNotNull())
              .withColumn("title", F.regexp_replace("title", r" \(\d{4}\)$", ""))
              .withColumn("_row", F.monotonically_increasing_id())
              .join(fl.dictionary(spark, data_dir).select("title"), "title", "left_semi"))
    # Each weekly row spans seven days: expand to (title, day), meet the
    # daily counts on an equi-join instead of a range join, and fold back.
    days = weekly.select("_row", "title_id", "title", "week", "gross", "theaters",
                         F.explode(F.sequence("week", F.date_add("week", 6))).alias("day"))
    return (days.join(fl.daily_counts(spark, data_dir), ["title", "day"], "left")
            .groupBy("_row", "title_id", "title", "week", "gross", "theaters")
            .agg(F.coalesce(F.sum("mentions"), F.lit(0)).cast("long").alias("mentions"))
            .select("title_id", "title", "week", "gross", "theaters", "mentions"))


def weekly_gross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: Pearson correlation of weekly gross with the week's mentions,
    over the weeks with a gross figure."""
    rows = gross_vs_mentions(spark, data_dir).where(F.col("gross").isNotNull())
    return rows.groupBy("title_id", "title").agg(F.count("*").alias("weeks"),
                                                 an.correlation("gross", "mentions").alias("r"))


def film_page_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary and weekly pages of indexed films that were never fetched successfully."""
    return pg.page_backlog(title_index(spark, data_dir), _pages(spark, data_dir))


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages from which nothing can be read, with the reason.

    They are kept with their HTML in a quarantine folder of the run.
    """
    path = f"{run_folder(spark, 'page_quarantine')}/quarantine"
    rejected = pg.unreadable_pages(_pages(spark, data_dir))
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path).select("page_id", "url", "reason")


def people_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worldwide gross and mentions of the films that each person is credited on, by role."""
    # Read once, for the credits and for the summaries.
    pages = indexed_summary_parts(spark, data_dir).checkpoint()
    films = pg.typed_summaries(pages).select("page_id", "title_id", "worldwide",
                                             F.regexp_replace("title", r" \(\d{4}\)$", "").alias("title"))
    talk = fl.daily_counts(spark, data_dir).groupBy("title").agg(F.sum("mentions").alias("mentions"))
    credited = pg.credits(pages).select("page_id", "name", "role").distinct().join(films, "page_id")
    # Films of the same title share its mentions, which count once.
    return (credited.groupBy("name", "role", "title").agg(F.count("*").alias("films"), F.sum("worldwide").alias("worldwide"))
            .join(talk, "title", "left").groupBy("name", "role")
            .agg(F.sum("films").alias("films"), F.sum("worldwide").alias("worldwide"),
                 F.coalesce(F.sum("mentions"), F.lit(0)).cast("long").alias("mentions")))
