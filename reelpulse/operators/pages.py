"""Box-office page jobs: page selection, structure extraction and typing.

Pages are selected by URL and status with plain predicates (pushed to the
scan) and read by one Python step in the same stage, so HTML never crosses a
shuffle.  The latest fetch per URL is then chosen among the small rows that
are left.  Everything that turns raw cell text into typed values is native
Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.functions import cleaning as cl
from reelpulse.functions.html import PAGE_PARTS, parts_batches, parts_schema
from reelpulse.session import ship_package

# URL forms of the page store.
SITE = "https://boxoffice.example/movies/"
# Site suffixes of page titles.
SUMMARY_SUFFIX = " - Box Office Results"
WEEKLY_SUFFIX = " - Weekly Box Office Results"
# Characters allowed in a title id taken from a link.
TITLE_ID_PATTERN = r"^[\p{L}\p{Nd}_\s\-(),':.]+$"


def is_listing(url: Column) -> Column:
    return url.contains("/alphabetical.htm")


def page_kind(url: Column) -> Column:
    """listing, weekly or summary, from the URL; null for other pages."""
    return (F.when(is_listing(url), F.lit("listing"))
            .when(url.contains("id=") & url.contains("page=weekly"), F.lit("weekly"))
            .when(url.contains("id="), F.lit("summary")))


def url_title_id(url: Column) -> Column:
    """The id in ``...id=<title_id>.htm``; null when absent."""
    found = F.regexp_extract(url, r"[?&]id=(.*?)\.htm", 1)
    return F.when(found != "", found)


def ok_pages(pages: DataFrame, kind: str) -> DataFrame:
    """Every fetch with status 200 of pages of ``kind``."""
    return (pages.where((F.col("http_status") == 200) & (page_kind(F.col("url")) == kind))
            .withColumn("kind", F.lit(kind)))


def latest_per_url(pages: DataFrame) -> DataFrame:
    """The ``page_id`` of the latest fetch of each URL (ties by the larger id)."""
    return (pages.groupBy("url")
            .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
            .select("page_id"))


def parts(pages: DataFrame, with_clean: bool = False, with_html: bool = False) -> DataFrame:
    """Structure of each page (``page_id``, ``html``, ``kind`` columns in).

    Output keeps every input column, but ``html`` only ``with_html``.
    """
    ship_package(pages.sparkSession)
    passed = T.StructType([f for f in pages.schema.fields if with_html or f.name != "html"])
    return pages.mapInArrow(lambda it: parts_batches(it, "kind", with_clean, passed),
                            parts_schema(passed))


def film_title(title: Column, kind: Column) -> Column:
    """Page title without the site suffix of its page kind."""
    return (F.when(kind == "weekly", F.regexp_replace(title, WEEKLY_SUFFIX + "$", ""))
            .otherwise(F.regexp_replace(title, SUMMARY_SUFFIX + "$", "")))


def page_titles(summary_and_weekly: DataFrame) -> DataFrame:
    """Film title of each page, entities decoded, site suffix removed."""
    return (summary_and_weekly.where(F.col("title").isNotNull())
            .select("page_id", "kind", film_title(F.col("title"), F.col("kind")).alias("title")))


def fact_entries() -> Column:
    """First-table facts followed by lifetime-gross rows, as (k, v) entries."""
    return F.concat(F.coalesce("facts", F.array().cast(PAGE_PARTS["facts"].dataType)),
                    F.coalesce("lifetime", F.array().cast(PAGE_PARTS["lifetime"].dataType)))


def fact_rows(summary_parts: DataFrame) -> DataFrame:
    """Raw facts per page; a later key replaces an earlier one."""
    entries = fact_entries()
    return (summary_parts.where(F.col("has_center"))
            .select("page_id", F.posexplode(entries).alias("_n", "_kv"))
            .groupBy("page_id", F.col("_kv.k").alias("fact_key"))
            .agg(F.max_by("_kv.v", "_n").alias("fact_value")))


def last_value_map(entries: Column) -> Column:
    """Map from (key, value) entries where the last entry of a key wins."""
    keys = F.transform(entries, lambda e: e["k"])
    distinct_keys = F.array_distinct(keys)
    return F.map_from_arrays(
        distinct_keys,
        F.transform(distinct_keys, lambda k: F.element_at(
            F.filter(entries, lambda e: e["k"] == k), -1)["v"]))


def credits(summary_parts: DataFrame) -> DataFrame:
    """Credited names per role, in page order; the last row of a role wins."""
    rows = summary_parts.select("page_id", F.posexplode("players").alias("_row", "_p"))
    role = F.regexp_replace(cl.strip(F.regexp_replace("_p.role", ":", "")), r"^(.*[^s])$", "$1s")
    names = F.filter(
        F.transform(F.filter(F.transform("_p.names", cl.strip), lambda n: ~n.startswith("(")),
                    lambda n: cl.strip(F.regexp_replace(n, r"\*+$", ""))),
        lambda n: n != "")
    last = (rows.select("page_id", role.alias("role"), "_row", names.alias("_names"))
            .groupBy("page_id", "role").agg(F.max_by("_names", "_row").alias("_names")))
    return (last.select("page_id", "role", F.posexplode("_names").alias("pos", "name"))
            .select("page_id", "role", F.col("pos").cast("int"), "name"))


def typed_summaries(summary_parts: DataFrame) -> DataFrame:
    """Typed summary columns from the raw facts of summary pages."""
    facts = last_value_map(fact_entries())
    def fact(key: str) -> Column:
        return cl.null_marker(F.try_element_at(F.col("_facts"), F.lit(key)))

    no_facts = F.col("facts").isNull()
    typed = summary_parts.withColumn("_facts", facts).select(
        "page_id",
        url_title_id(F.col("url")).alias("title_id"),
        film_title(F.col("title"), F.col("kind")).alias("title"),
        F.when(~no_facts, fact("Distributor")).alias("distributor"),
        F.when(~no_facts, fact("Genre")).alias("genre"),
        F.when(~no_facts, fact("MPAA Rating")).alias("mpaa_rating"),
        F.when(~no_facts, cl.clean_date(fact("Release Date"))).alias("release_date"),
        F.when(~no_facts, cl.clean_runtime(fact("Runtime"))).alias("runtime"),
        F.when(~no_facts, cl.clean_budget(fact("Production Budget"))).alias("production_budget"),
        # The grosses have a box of their own, which a page without facts may hold.
        cl.clean_money(fact("Domestic")).alias("domestic"),
        cl.clean_money(fact("Foreign")).alias("foreign"),
        cl.clean_money(fact("Worldwide")).alias("worldwide"),
        F.coalesce("error", F.when(no_facts, F.lit("no facts"))).alias("error"))
    return typed


def weekly_rows(weekly_parts: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Typed chart rows of weekly pages (one per data row of each table).

    Rows also carry ``page_id`` and the page's film ``title``; with
    ``keep_empty`` a page without chart rows keeps one row whose chart
    fields (``week_number`` included) are all null.
    """
    explode = F.explode_outer if keep_empty else F.explode
    rows = weekly_parts.select("page_id", "url", "title", "kind", explode("weeks").alias("_w"))

    def cell(i: int) -> Column:
        return cl.null_marker(F.get(F.col("_w.cells"), i))

    return rows.select(
        url_title_id(F.col("url")).alias("title_id"),
        cl.week_start(F.get(F.col("_w.cells"), 0), F.col("_w.year")).alias("week"),
        cl.clean_chart_int(cell(1)).alias("rank"),
        cl.clean_chart_money(cell(2)).alias("gross"),
        cl.clean_chart_percent(cell(3)).alias("week_over_week_change"),
        cl.clean_chart_int(cell(4)).alias("theaters"),
        cl.clean_chart_int(cell(5)).alias("theatre_change"),
        cl.clean_chart_money(cell(6)).alias("average_per_theatre"),
        cl.clean_chart_money(cell(7)).alias("gross_to_date"),
        cl.clean_chart_int(cell(8)).alias("week_number"),
        "page_id",
        film_title(F.col("title"), F.col("kind")).alias("title"),
        F.col("_w").isNotNull().alias("_has_row"))


def link_title_id(href: Column) -> Column:
    """The title id a film link names; null when it has none or an unusual one."""
    found = F.regexp_extract(href, r"id=(.*?)\.htm", 1)
    return F.when(href.rlike(r"id=.*?\.htm") & found.rlike(TITLE_ID_PATTERN), found)


def title_links(listing_parts: DataFrame) -> DataFrame:
    """Every film link of listing pages with its parsed title id and name."""
    links = listing_parts.select("page_id", F.posexplode("links").alias("link_pos", "_l"))
    return links.select("page_id", F.col("link_pos").cast("int"), link_title_id(F.col("_l.href")).alias("title_id"),
                        F.col("_l.text").alias("name"))


def title_index(links: DataFrame, suffix_duplicates: bool = False) -> DataFrame:
    """One name per title id: that of the last link in (page, position) order.

    Equal names under different ids are left as they are unless
    ``suffix_duplicates``, which appends `` (2)``, `` (3)``, ... to the second
    and later ids of a name, in id order.
    """
    index = (links.where(F.col("title_id").isNotNull())
             .groupBy("title_id")
             .agg(F.max_by("name", F.struct("page_id", "link_pos")).alias("name")))
    if not suffix_duplicates:
        return index
    # A name's ids are few (one per film of that name), so a window per name is small.
    n = F.row_number().over(Window.partitionBy("name").orderBy("title_id"))
    return index.select("title_id", F.when(n > 1, F.concat("name", F.lit(" ("),
                                                          n.cast("string"), F.lit(")")))
                        .otherwise(F.col("name")).alias("name"))


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Fetches from which nothing can be read: ``page_id``, ``url``, ``reason`` and ``html``.

    A page whose structure cannot be parsed at all counts as one without links,
    charts or facts, by its kind.
    """
    judged = parts(pages.select("page_id", "url", "http_status", "html", page_kind(F.col("url")).alias("kind")),
                   with_html=True)
    kind = F.col("kind")
    linked = F.exists("links", lambda link: link_title_id(link["href"]).isNotNull())
    reason = (F.when(~F.col("http_status").eqNullSafe(200), "http_status")
              .when(kind.isNull(), "unknown_kind")
              .when((kind == "listing") & ~F.coalesce(linked, F.lit(False)), "no_links")
              .when((kind == "weekly") & ~F.coalesce("has_chart", F.lit(False)), "no_weeks")
              .when((kind == "summary") & F.col("facts").isNull(), "no_facts"))
    return judged.select("page_id", "url", reason.alias("reason"), "html").where(F.col("reason").isNotNull())


def pager_count(hrefs: Column) -> Column:
    """First digits of the last href containing ``page``; 1 when none."""
    last = F.try_element_at(F.filter(hrefs, lambda h: h.contains("page")), F.lit(-1))
    digits = F.regexp_extract(last, r"(\d+)", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("int")), F.lit(1))


def expected_listing_urls(first_pages: DataFrame) -> DataFrame:
    """Every listing URL a bucket should have, from its first page's count."""
    pages = (first_pages.where(F.col("n_pages") >= 1)
             .select("bucket", F.explode(F.sequence(F.lit(1), F.col("n_pages"))).alias("page_no")))
    url = F.when(F.col("page_no") == 1,
                 F.concat(F.lit(SITE + "alphabetical.htm?letter="), F.col("bucket"),
                          F.lit("&p=.htm"))) \
        .otherwise(F.concat(F.lit(SITE + "alphabetical.htm?letter="), F.col("bucket"),
                            F.lit("&page="), F.col("page_no").cast("string"), F.lit("&p=.htm")))
    return pages.select("bucket", F.col("page_no").cast("int"), url.alias("url"))


def summary_url(title_id: Column) -> Column:
    return F.concat(F.lit(SITE + "?id="), title_id, F.lit(".htm"))


def weekly_url(title_id: Column) -> Column:
    return F.concat(F.lit(SITE + "?page=weekly&id="), title_id, F.lit(".htm"))


def resolve_requests(requests: DataFrame, index: DataFrame, pages: DataFrame) -> DataFrame:
    """Each lookup resolved by URL or by title id to a stored page.

    Equal lookups are resolved once.  Requests without a lookup, and lookups
    that name no URL, are set aside before they meet other tables.
    """
    asked = requests.select("request_id", "lookup", F.coalesce("view", F.lit("")).alias("view"))
    named = asked.where(F.col("lookup").isNotNull())
    known = index.select(F.col("title_id").alias("lookup"), F.lit(True).alias("_known"))
    url = (F.when(F.lower("lookup").contains("http"), F.col("lookup"))
           .when(F.col("_known") & (F.col("view") == "summary"), summary_url(F.col("lookup")))
           .when(F.col("_known") & (F.col("view") == "weekly"), weekly_url(F.col("lookup"))))
    urls = (named.select("lookup", "view").distinct().join(known, "lookup", "left")
            .select("lookup", "view", url.alias("url")).where(F.col("url").isNotNull()))
    stored = (pages.where(F.col("http_status") == 200)
              .groupBy("url")
              .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")))
    # Written out, so that a popular lookup's requests can be split over tasks.
    found = urls.join(stored, "url", "left").checkpoint()
    status = (F.when(F.col("url").isNull(), F.lit("invalid"))
              .when(F.col("page_id").isNull(), F.lit("missing"))
              .otherwise(F.lit("ok")))
    resolved = (named.join(found, ["lookup", "view"], "left")
                .select("request_id", "url", status.alias("status"), "page_id"))
    blank = asked.where(F.col("lookup").isNull()).select(
        "request_id", F.lit(None).cast("string").alias("url"), F.lit("invalid").alias("status"),
        F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"))
    return resolved.unionByName(blank)


def page_backlog(index: DataFrame, pages: DataFrame) -> DataFrame:
    """Per indexed film and view without a good fetch: its ``url``, ``attempts`` and ``last_status``."""
    views = F.array(*(F.struct(F.lit(view).alias("view"), url(F.col("title_id")).alias("url"))
                      for view, url in (("summary", summary_url), ("weekly", weekly_url))))
    wanted = index.select("title_id", F.explode(views).alias("_v")).select("title_id", "_v.view", "_v.url")
    fetched = (pages.groupBy("url")
               .agg(F.count("*").alias("attempts"), F.max(F.col("http_status") == 200).alias("_good"),
                    F.max_by("http_status", F.struct("fetched_at", "page_id")).alias("last_status")))
    return (wanted.join(fetched, "url", "left").where(~F.coalesce("_good", F.lit(False)))
            .select("title_id", "view", "url", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_status"))


def snake_case(key: Column) -> Column:
    """Raw fact key to its column name: 'MPAA Rating' -> 'mpaa_rating'."""
    joined = F.regexp_replace(key, " ", "")
    split_caps = F.regexp_replace(joined, r"([A-Z]+)([A-Z][a-z])", "$1_$2")
    split_lower = F.regexp_replace(split_caps, r"([a-z\d])([A-Z])", "$1_$2")
    return F.lower(F.regexp_replace(split_lower, "-", "_"))


def noise_key(key: Column) -> Column:
    """Keys dropped from typed summaries: totals and keys with a full stop."""
    return key.contains("Total Gross") | key.contains(".")


SUMMARY_COLUMNS = ["title_id", "title", "distributor", "genre", "mpaa_rating", "release_date",
                   "runtime", "production_budget", "domestic", "foreign", "worldwide", "error"]
WEEKLY_COLUMNS = ["title_id", "week", "rank", "gross", "week_over_week_change", "theaters",
                  "theatre_change", "average_per_theatre", "gross_to_date", "week_number"]


def sorted_json(df: DataFrame, columns: list[str], pretty: bool = False) -> Column:
    """A JSON object of ``columns`` with keys in ascending order and nulls kept
    (indented over several lines with ``pretty``)."""
    options = {"ignoreNullFields": "false"}
    if pretty:
        options["pretty"] = "true"
    return F.to_json(F.struct(*[F.col(c) for c in sorted(columns)]), options)


def weeks_document(weekly: DataFrame) -> DataFrame:
    """Per weekly page: its rows as a week-ordered list (empty if none).

    ``weekly`` comes from :func:`weekly_rows` with ``keep_empty``; a page's
    rows are bounded by its chart length, so gathering them is cheap.
    """
    fields = sorted(c for c in WEEKLY_COLUMNS if c != "title_id")
    entry = F.when(F.col("_has_row"), F.struct(
        F.col("week").isNull().alias("_nullweek"), F.col("week").alias("_week"),
        F.struct(*fields).alias("_row")))
    return (weekly.groupBy("page_id", "title_id")
            .agg(F.array_sort(F.collect_list(entry)).alias("_rows"))
            .select("title_id", F.transform("_rows", lambda r: r["_row"]).alias("weeks")))


def typed_fact_map(summary_parts: DataFrame) -> DataFrame:
    """Every raw fact of a summary page as a map keyed by snake-case names,
    noise keys (totals, keys with a full stop) removed."""
    facts = last_value_map(fact_entries())
    kept = F.map_filter(facts, lambda k, v: ~noise_key(k))
    return summary_parts.select("page_id", F.transform_keys(kept, lambda k, v: snake_case(k))
                                .alias("facts"))
