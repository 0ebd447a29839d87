"""Fetched pages: header and row extraction, records, routing, URL checks
and the weekly and recap ingests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.text import (INTEGER_PATTERN, parse_page_number, strip_control,
                                     strip_space)
from gridcast.functions.urls import category_from_url, url_int_param, url_param, url_part
from gridcast.operators.current import latest_by
from gridcast.operators.priors import recap_ppg
from gridcast.operators.records import clean_keys, drop_blank_keys, last_wins_record
from gridcast.session import output_dir
from gridcast.sources.html import TR_SCHEMA, ok_pages
from gridcast.sources.parsed_pages import latest_page_rows, parsed_page_rows
from gridcast.sources.storage import store
from gridcast.sources.tables import CATEGORIES, read_table

TR_COLUMNS = set(TR_SCHEMA.fieldNames())


# ------------------------------------------------------------ extraction

def headers_of(rows: DataFrame) -> DataFrame:
    """Every th inside a tr, in document order, numbered per page from 0."""
    return (rows.where(F.col("tr_idx") == 0)
            .select("page_id", F.posexplode("page_headers").alias("pos", "header"))
            .select("page_id", F.col("pos").cast("int").alias("pos"), "header"))


def data_rows_of(rows: DataFrame, on_ragged: str = "stop") -> DataFrame:
    """The tr after the first, in order; with ``stop`` only those before the
    first row whose width differs from the page's header count."""
    if on_ragged not in ("stop", "keep"):
        raise ValueError("on_ragged must be 'stop' or 'keep'")
    r = rows.where(F.col("tr_idx") >= 1)
    if on_ragged == "stop":
        r = r.where(F.col("ragged_at").isNull() | (F.col("tr_idx") < F.col("ragged_at")))
    return r.withColumn("row_idx", (F.col("tr_idx") - 1).cast("int"))


def records_of(rows: DataFrame) -> DataFrame:
    """Data rows (stop rule) as records of cleaned header name -> cell."""
    extra = [c for c in rows.columns if c not in TR_COLUMNS]
    # A column of its own, else Spark would clean all names again for every name.
    d = data_rows_of(rows, "stop").withColumn("_keys", clean_keys(F.col("page_headers")))
    keys = F.col("_keys")
    return d.select("page_id", "row_idx", "tr_idx", *extra,
                    last_wins_record(keys, F.col("texts")).alias("record"),
                    last_wins_record(keys, F.col("links")).alias("links"))


def html_table_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table header cell on each successfully fetched page."""
    return headers_of(parsed_page_rows(spark, data_dir))


def html_table_rows(spark: SparkSession, data_dir: str, on_ragged: str = "stop") -> DataFrame:
    """Data rows of each page's leader table as cell texts, stopping at the
    first ragged row (``on_ragged='keep'`` keeps all rows)."""
    d = data_rows_of(parsed_page_rows(spark, data_dir), on_ragged)
    return d.select("page_id", "row_idx", F.col("texts").alias("cells"))


def clean_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names with control characters 1-31 deleted; spaces kept."""
    h = headers_of(parsed_page_rows(spark, data_dir))
    return h.select("page_id", "pos", strip_control("header").alias("header_clean"))


def cells_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extracted row as a record of header name -> cell (last repeated
    header wins)."""
    return records_of(parsed_page_rows(spark, data_dir)).drop("tr_idx", "links")


def drop_blank_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without the spacer column whose header is empty."""
    r = records_of(parsed_page_rows(spark, data_dir))
    return r.select("page_id", "row_idx", drop_blank_keys(F.col("record")).alias("record"))


def row_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table rows per page by cell count, with the page's header count."""
    rows = parsed_page_rows(spark, data_dir)
    return rows.groupBy("page_id", F.size("tags").cast("int").alias("width")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.size("page_headers")).cast("int").alias("header_width"))


def _rk_pages(rows: DataFrame) -> DataFrame:
    """Pages with a th reading 'Rk', and the position of that th within the
    row that declares it (the rank column)."""
    th = rows.select("page_id", "tr_idx", F.posexplode(F.arrays_zip("tags", "texts"))
                     .alias("i", "c"))
    rk = th.where((F.col("c.tags") == "th") & (strip_control(F.col("c.texts")) == "Rk"))
    return rk.groupBy("page_id").agg(F.min(F.struct("tr_idx", "i")).alias("at")).select(
        "page_id", F.col("at.i").cast("int").alias("rk_pos"))


def drop_repeated_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of older-layout tables without the header rows repeated inside
    them (rank cell reading 'Rk')."""
    rows = parsed_page_rows(spark, data_dir)
    d = data_rows_of(rows, "keep").join(_rk_pages(rows), "page_id")
    cell = F.try_element_at(F.col("texts"), F.col("rk_pos") + 1)
    keep = cell.isNull() | (strip_control(cell) != "Rk")
    return d.where(keep).select("page_id", "row_idx", F.col("texts").alias("cells"))


def offset_header_records(rows: DataFrame) -> DataFrame:
    """Records of older-layout season pages among parsed ``rows``, numbered by page, with
    the page's ``url``: the first table's second row is the header (it starts with 'Rk');
    repeated header rows and the blank spacer column are dropped; each record maps
    header -> trimmed cell."""
    rows = rows.where(F.col("table_idx") == 0)
    first_tag = F.try_element_at(F.col("tags"), F.lit(1))
    first_text = F.try_element_at(F.col("texts"), F.lit(1))
    head = rows.where((F.col("row_in_table") == 1) & (first_tag == "th")
                      & (strip_space(first_text) == "Rk")).select(
        "page_id", F.transform("texts", lambda t: strip_space(t)).alias("header"))
    data = rows.where(F.col("row_in_table") > 1).join(head, "page_id").where(
        F.size("texts") == F.size("header"))
    data = data.where(strip_space(F.try_element_at(F.col("texts"), F.lit(1))) != "Rk")
    rec = last_wins_record(F.col("header"), F.transform("texts", lambda t: strip_space(t)))
    rec = F.map_filter(rec, lambda k, v: k != "")
    w = Window.partitionBy("page_id").orderBy("tr_idx")
    return data.select("page_id", (F.row_number().over(w) - 1).cast("int").alias("row_idx"),
                       rec.alias("record"), "url")


def html_table_offset_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older-layout season pages as records of header and trimmed cell."""
    return offset_header_records(parsed_page_rows(spark, data_dir)).drop("url")


# ------------------------------------------------------------------ URLs

def route_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of every fetched page by a case-sensitive URL substring test."""
    p = read_table(spark, data_dir, "stat_pages")
    return p.select("page_id", category_from_url("url").alias("category"))


def url_components(urls: DataFrame) -> DataFrame:
    """Scheme, host, path, query, fragment and the week, season and category
    parameters of a ``url`` column; all NULL when the URL does not parse or
    has no scheme."""
    scheme = url_part("url", "PROTOCOL")
    parts = {
        "scheme": scheme, "host": url_part("url", "HOST"), "path": url_part("url", "PATH"),
        "query": url_part("url", "QUERY"), "fragment": url_part("url", "REF"),
        "week": url_param("url", "week"), "season": url_param("url", "season"),
        "category": F.coalesce(url_param("url", "showCategory"),
                               url_param("url", "statisticCategory")),
    }
    ok = scheme.isNotNull()
    return urls.select("url", *[F.when(ok, c).alias(k) for k, c in parts.items()])


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of every distinct fetched or requested URL."""
    urls = (read_table(spark, data_dir, "stat_pages").select("url")
            .union(read_table(spark, data_dir, "page_requests").select("url"))
            .where(F.col("url").isNotNull()).distinct())
    return url_components(urls)


def latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetched URL: fetch count, latest fetch and status, whether any
    fetch succeeded and the latest successful one."""
    p = read_table(spark, data_dir, "stat_pages")
    good = (F.col("status") == 200) & F.col("html").isNotNull()
    g = p.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max(F.struct("fetched_at", "page_id", "status")).alias("latest"),
        F.max(good).alias("ok"),
        F.max(F.when(good, F.struct("fetched_at", "page_id"))).alias("last_ok"))
    return g.select("url", "fetches", F.col("latest.page_id").alias("latest_page_id"),
                    F.col("latest.status").alias("latest_status"),
                    F.coalesce(F.col("ok"), F.lit(False)).alias("ok"),
                    F.col("last_ok.page_id").alias("last_ok_page_id"))


def request_checks(requests: DataFrame) -> DataFrame:
    """Validity of each fetch request: an http(s) URL with a host (as
    stored), an integer or NULL week, a category; failing fields in order."""
    scheme = F.lower(url_part("url", "PROTOCOL"))
    host = url_part("url", "HOST")
    url_ok = F.coalesce(scheme.isin("http", "https") & host.isNotNull() & (host != ""),
                        F.lit(False))
    week_ok = F.col("week").isNull() | F.coalesce(F.col("week").rlike(INTEGER_PATTERN),
                                                  F.lit(False))
    cat_ok = F.col("category").isNotNull()
    reasons = F.array_compact(F.array(F.when(~url_ok, F.lit("url")),
                                      F.when(~week_ok, F.lit("week")),
                                      F.when(~cat_ok, F.lit("category"))))
    week_int = F.when(F.col("week").rlike(INTEGER_PATTERN), F.col("week").try_cast("int"))
    return requests.select("*", (url_ok & week_ok & cat_ok).alias("valid"),
                           reasons.alias("reasons"), week_int.alias("week_int"))


def validate_page_requests(spark: SparkSession, data_dir: str, out: str | None = None
                           ) -> DataFrame:
    """Valid and rejected fetch requests, written apart (``valid=true`` and
    ``valid=false`` folders)."""
    checked = request_checks(read_table(spark, data_dir, "page_requests"))
    path = out or output_dir(spark, "page_requests_checked")
    stored = store(checked, path, partition_by=["valid"])
    return stored.select("request_id", "valid", "reasons", "week_int")


def fetch_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and week: requested weekly pages, those fetched
    successfully and those never satisfied."""
    req = read_table(spark, data_dir, "page_requests").select(F.trim("url").alias("url"))
    scheme = F.lower(url_part("url", "PROTOCOL"))
    host = url_part("url", "HOST")
    req = req.where(scheme.isin("http", "https") & host.isNotNull() & (host != "")
                    & (url_part("url", "PATH") == "/weekly"))
    req = req.select("url", F.lower(url_param("url", "showCategory")).alias("category"),
                     url_int_param("url", "week").alias("week"))
    req = req.where(F.col("category").isNotNull() & F.col("week").isNotNull()).distinct()
    p = read_table(spark, data_dir, "stat_pages")
    done = ok_pages(p).select("url").distinct().withColumn("hit", F.lit(1))
    j = req.join(done, "url", "left")
    g = j.groupBy("category", "week").agg(F.count(F.lit(1)).alias("requested"),
                                          F.count("hit").alias("satisfied"))
    return g.withColumn("missing", F.col("requested") - F.col("satisfied"))


# --------------------------------------------------------------- ingests

# Leader-table headers and the weekly columns they fill.
WEEKLY_HEADERS = {"Name": "name", "Team": "team", "Opp": "opp", "Score": "score",
                  "Comp": "comp", "Att": "att", "Yds": "yds", "TD": "td", "Int": "ints",
                  "Sck": "sck", "FUM": "fum", "Rate": "rate", "Rec": "rec", "Avg": "avg"}
WEEKLY_PAGE_COLUMNS = ["page_id", "row_idx", "category", "season", "week", "name", "team", "opp",
                       "score", "comp", "att", "yds", "td", "ints", "sck", "fum", "rate", "rec",
                       "avg"]


def latest_ok_pages(stat_pages: DataFrame, path: str) -> DataFrame:
    """``page_id`` and ``url`` of successful fetches of URLs with the given path, latest
    per URL. Page bodies stay where they are."""
    p = ok_pages(stat_pages).where(url_part("url", "PATH") == path).select("url", "fetched_at", "page_id")
    return latest_by(p, ["url"], ["fetched_at", "page_id"]).select("page_id", "url")


def weekly_page_rows(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Leader-table records of weekly pages' parsed ``rows`` (with ``url``) as raw text
    columns, with category, season and week from each page's own URL. ``extra`` may ask
    for ``player_id`` (from the name cell's profile link), ``url`` and ``fetched_at``."""
    extra = list(extra or [])
    rec = records_of(rows)
    text = {"name", "team", "opp", "score"}
    cols = []
    for header, name in WEEKLY_HEADERS.items():
        v = F.col("record").getItem(header)
        cols.append((strip_control(v) if name in text else v).alias(name))
    pid = F.regexp_extract(F.col("links").getItem("Name"), r"/players/([0-9]+)", 1)
    more = {"player_id": F.when(pid != "", pid.cast("long")), "url": F.col("url"),
            "fetched_at": F.col("fetched_at") if "fetched_at" in extra else F.lit(None)}
    out = rec.select("page_id", "row_idx", category_from_url("url").alias("category"),
                     url_int_param("url", "season").alias("season"),
                     url_int_param("url", "week").alias("week"), *cols,
                     *[more[e].alias(e) for e in extra])
    return out.select(*WEEKLY_PAGE_COLUMNS, *extra)


def ingest_weekly_pages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse the latest successful fetch of every weekly leader page into raw
    text rows per category; rows are stored partitioned by season and
    category, and pages that yield no rows are listed beside them."""
    pages = latest_ok_pages(read_table(spark, data_dir, "stat_pages"), "/weekly")
    rows = weekly_page_rows(latest_page_rows(spark, data_dir, pages))
    base = out or output_dir(spark, "weekly_pages")
    stored = store(rows, base + "/rows", partition_by=["season", "category"])
    empty = pages.join(stored.select("page_id").distinct(), "page_id", "left_anti")
    store(empty, base + "/empty_pages")
    return stored.select(*WEEKLY_PAGE_COLUMNS)


RECAP_PAGE_COLUMNS = ["page_id", "row_idx", "category", "season", "player", "team",
                      "yds_per_game", "td", "ints", "fum", "rate", "ppg"]


def recap_page_rows(records: DataFrame) -> DataFrame:
    """Season-totals ``records`` (with ``page_id``, ``row_idx`` and ``url``) with typed numbers
    and points per game."""
    cat = F.upper(url_param("url", "statisticCategory"))
    r = F.col("record")
    is_pass = F.col("category") == "PASSING"
    null = F.lit(None).cast("double")
    out = records.select(
        "page_id", "row_idx", cat.alias("category"),
        url_int_param("url", "season").alias("season"),
        strip_control(r.getItem("Player")).alias("player"),
        strip_control(r.getItem("Team")).alias("team"),
        parse_page_number(r.getItem("Yds/G")).alias("yds_per_game"),
        parse_page_number(r.getItem("TD")).alias("td"),
        parse_page_number(r.getItem("Int")).alias("ints"),
        parse_page_number(r.getItem("FUM")).alias("fum"),
        parse_page_number(r.getItem("Rate")).alias("rate"))
    out = out.withColumns({
        "ints": F.when(is_pass, F.col("ints")).otherwise(null),
        "rate": F.when(is_pass, F.col("rate")).otherwise(null),
        "fum": F.when(is_pass, null).otherwise(F.col("fum")),
    })
    out = out.withColumn("ppg", recap_ppg(F.col("category"), F.col("yds_per_game"), F.col("td"),
                                          F.col("ints"), F.col("fum")))
    return out.select(*RECAP_PAGE_COLUMNS)


def ingest_recap_pages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse the latest successful fetch of every season-totals page (all
    result pages of a category) into prior-season rows with points per game,
    stored as one table per category."""
    pages = latest_ok_pages(read_table(spark, data_dir, "stat_pages"), "/categorystats")
    rows = recap_page_rows(records_of(latest_page_rows(spark, data_dir, pages)))
    stored = store(rows, out or output_dir(spark, "recap_pages"), partition_by=["category"])
    return stored.select(*RECAP_PAGE_COLUMNS)


# Columns each category's batch carries when batches are appended.
BATCH_COLUMNS = {
    "passing": ["page_id", "row_idx", "category", "name", "yds", "rate"],
    "rushing": ["page_id", "row_idx", "category", "name", "yds", "avg"],
    "receiving": ["page_id", "row_idx", "category", "name", "yds", "rec", "avg"],
}


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append per-category page batches into one table by column name; a
    column a batch lacks is NULL and duplicates are kept."""
    pages = latest_ok_pages(read_table(spark, data_dir, "stat_pages"), "/weekly")
    rows = weekly_page_rows(latest_page_rows(spark, data_dir, pages))
    batches = [rows.where(F.col("category") == c).select(*BATCH_COLUMNS[c]) for c in CATEGORIES]
    u = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
    return u.select("page_id", "row_idx", "category", "name", "yds", "rate", "rec", "avg")
