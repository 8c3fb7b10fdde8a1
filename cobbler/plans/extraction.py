"""Extraction jobs: landed store responses to raw product records.

Fetching is done elsewhere; every response lands as a row of `landed_pages`.
These jobs validate requests, list the URLs a crawl must fetch, keep the usable
responses, and parse them: hoka listing tiles (HTML) with a detail-page size
fallback, nike API replies (JSON, parsed in the JVM) folded across size
listings, and World Balance collection cards (HTML) walked page by page until
the first failed or empty page.  HTML is parsed once per page in
`mapInArrow`; all field rules are column expressions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cobbler.functions.extra import parses_as_json
from cobbler.functions.prices import card_price_pair, tile_price_number
from cobbler.functions.sizes import in_size_list, listed_sizes, sort_sizes
from cobbler.functions.text import is_blank, strip_tile_prefix, strip_ws, title_from_url
from cobbler.functions.urls import hoka_image, hoka_link, worldbalance_image, worldbalance_link
from cobbler.operators import html_parse
from cobbler.operators.sizing import broadcast_if_within
from cobbler.profiles import HOKA_LOCALE_BASE, NIKE_API_HOST, NIKE_SITE_BASE, WORLDBALANCE_COLLECTIONS
from cobbler.sources.raw_zone import land_csv, read_raw_csv
from cobbler.tables import PRODUCT_COLUMNS, read_table
from cobbler.workspace import checkpoint_root, new_work_dir

KNOWN_BRANDS = ("hoka", "nike", "worldbalance")
log = logging.getLogger(__name__)

RECORD_COLUMNS = ["id", "title", "subTitle", "url", "image", "price_sale", "price_original", "gender",
                  "age_group", "brand", "extra"]


def empty_strings() -> Column:
    return F.array().cast("array<string>")


# ---- requests and frontiers ---------------------------------------------------

def dispatch_requests(requests: DataFrame, categories: DataFrame) -> DataFrame:
    """Validate requests and resolve brand, category and page limit (first error wins)."""
    nike = categories.where(F.col("brand") == "nike")
    names = nike.select(F.lower("category").alias("_name"), F.col("category").alias("_key")).unionByName(
        nike.where(F.col("alias").isNotNull()).select(F.lower("alias").alias("_name"), F.col("category").alias("_key")))
    names = names.groupBy("_name").agg(F.min("_key").alias("_key"))
    brand = F.coalesce(F.lower(F.col("brand")), F.lit("adidas"))
    req = requests.select("request_id", brand.alias("brand"), F.col("category").alias("_sent"),
                          F.col("pages"), F.lower(F.col("category")).alias("_lower"))
    req = req.join(broadcast_if_within(names), F.col("_lower") == F.col("_name"), "left")
    pages_t = F.trim(F.col("pages"))
    num = F.when(F.col("pages").isNull(), F.lit(-1)).when(pages_t.rlike(r"^[+-]?[0-9]+$"), pages_t.try_cast("int"))
    missing_cat = F.col("_sent").isNull() | (F.col("_sent") == "")
    is_all = F.col("_lower") == "all"
    error = (F.when(F.col("pages").isNotNull() & num.isNull(), F.lit("pages_invalid"))
             .when(missing_cat, F.lit("category_missing"))
             .when(~F.col("brand").isin(*KNOWN_BRANDS), F.lit("brand_unknown"))
             .when((F.col("brand") == "nike") & ~is_all & F.col("_key").isNull(), F.lit("category_unknown")))
    category = (F.when(missing_cat, F.lit(None).cast("string"))
                .when(is_all, F.lit("all"))
                .when(F.col("brand") == "nike", F.col("_key"))
                .otherwise(F.col("_sent")))
    return req.select("request_id", "brand", category.alias("category"), num.alias("num_pages"),
                      error.isNull().alias("accepted"), error.alias("error"))


def category_frontier(dispatched: DataFrame, categories: DataFrame) -> DataFrame:
    """Listing URLs of every accepted request, numbered by category order then size order."""
    acc = dispatched.where(F.col("accepted")).select("request_id", "brand", "category")
    cats = broadcast_if_within(
        categories.select(F.col("brand").alias("_b"), F.col("category").alias("_c"), "ord", "size_urls"))
    # "all" takes every category of its brand, anything else its own: two equi-joins.
    every = acc.where(F.col("category") == "all").join(cats, F.col("brand") == F.col("_b"), "left")
    one = acc.where(~F.coalesce(F.col("category") == "all", F.lit(False))) \
        .join(cats, (F.col("brand") == F.col("_b")) & (F.col("category") == F.col("_c")), "left")
    j = every.unionByName(one).withColumn("category", F.coalesce(F.col("_c"), F.col("category")))
    nike = j.where(F.col("brand") == "nike").select(
        "request_id", "brand", "category", "ord", F.posexplode("size_urls").alias("_pos", "_size"))
    nike = nike.select("request_id", "brand", "category", "ord", "_pos", F.col("_size.label").alias("size_label"),
                       F.concat(F.lit(NIKE_SITE_BASE), F.col("_size.path")).alias("url"))
    other = j.where(F.col("brand") != "nike").select(
        "request_id", "brand", "category", "ord", F.lit(0).alias("_pos"), F.lit(None).cast("string").alias("size_label"),
        F.when(F.col("brand") == "hoka", F.concat(F.lit(HOKA_LOCALE_BASE), F.col("category"), F.lit("/?sz=200")))
         .otherwise(F.concat(F.lit(WORLDBALANCE_COLLECTIONS), F.col("category"))).alias("url"))
    urls = nike.unionByName(other)
    # A request lists at most every category's sizes: a small group.
    w = Window.partitionBy("request_id").orderBy(F.col("ord").asc_nulls_last(), "_pos", "category")
    return urls.select("request_id", "brand", "category", "size_label",
                       F.row_number().over(w).alias("seq"), "url")


def accepted_crawls(dispatched: DataFrame) -> DataFrame:
    return dispatched.where(F.col("accepted")).select(F.col("request_id").alias("crawl_id"), "num_pages")


def of_accepted_crawls(pages: DataFrame, dispatched: DataFrame) -> DataFrame:
    """Pages of accepted crawls; the crawl ids (one per request) are broadcast within the bound."""
    crawls = broadcast_if_within(accepted_crawls(dispatched).select("crawl_id"), beyond="shuffle_hash")
    return pages.join(crawls, "crawl_id", "left_semi")


# ---- usable responses and category attributes --------------------------------

def is_usable() -> Column:
    """Whether a store profile may parse a landed response."""
    b, kind, status = F.col("brand"), F.col("kind"), F.col("status")
    ok = ((b == "hoka") & (status < 400)) | ((b == "worldbalance") & (status == 200)) \
        | ((b == "nike") & (kind == "listing")) \
        | ((b == "nike") & (kind == "api") & ~F.col("content_type").startswith("text/html")
           & parses_as_json(F.col("body")))
    return F.coalesce(ok, F.lit(False))


def usable_pages(landed: DataFrame) -> DataFrame:
    """Responses each profile may parse; one bad response drops only its own records."""
    return landed.where(is_usable())


def with_category_attributes(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach gender, age group and subtitle by (brand, category); unknown gives [], '' and null/''."""
    cats = categories.select(F.col("brand").alias("_cb"), F.col("category").alias("_cc"),
                             F.col("gender").alias("_g"), F.col("age_group").alias("_a"),
                             F.col("subTitle").alias("_s"), F.lit(True).alias("_hit"))
    j = df.join(broadcast_if_within(cats), (F.col("brand") == F.col("_cb")) & (F.col("category") == F.col("_cc")),
                "left")
    return j.withColumn("gender", F.coalesce(F.col("_g"), empty_strings())) \
        .withColumn("age_group", F.coalesce(F.col("_a"), F.lit(""))) \
        .withColumn("subTitle", F.when(F.col("_hit"), F.col("_s"))
                    .when(F.col("brand") == "worldbalance", F.lit("")).otherwise(F.lit(None).cast("string"))) \
        .drop("_cb", "_cc", "_g", "_a", "_s", "_hit")


def enrich_category(landed: DataFrame, categories: DataFrame) -> DataFrame:
    listing = landed.where(F.col("kind") == "listing").select("page_id", "brand", "category")
    return with_category_attributes(listing, categories).select("page_id", "gender", "age_group", "subTitle")


def parse_pages(pages: DataFrame, find: Callable[[html_parse.Node], list[dict]], schema: pa.Schema) -> DataFrame:
    """The rows that `find` makes of each HTML page of `pages`, spread evenly across tasks.

    Parsing runs in Python at a few MB per second per core.  Where the scan already has a
    partition for every core, pages are parsed where they are read.  Otherwise one split
    can hold most of the bodies, so they are dealt out by `page_id`; the explicit count
    keeps adaptive execution from merging the partitions back by byte size.
    """
    spark = pages.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        pages = pages.repartition(cores, "page_id")
    return pages.mapInArrow(html_parse.page_rows(find, schema), spark.createDataFrame(schema.empty_table()).schema)


# ---- hoka -------------------------------------------------------------------

def hoka_listing_pages(landed: DataFrame) -> DataFrame:
    return landed.where((F.col("brand") == "hoka") & (F.col("kind") == "listing") & (F.col("status") < 400))


def raw_tiles(listing_pages: DataFrame) -> DataFrame:
    """Parse listing bodies once: one row of raw strings per tile."""
    return parse_pages(listing_pages.select("page_id", "crawl_id", "category", "body"),
                       html_parse.product_tiles, html_parse.TILE_SCHEMA)


def _srcset_last(s: Column) -> Column:
    pieces = F.filter(F.split(F.coalesce(s, F.lit("")), ","), lambda p: strip_ws(p) != "")
    firsts = F.transform(pieces, lambda p: F.split(strip_ws(p), r"(?U)\s+").getItem(0))
    return F.when(F.size(firsts) > 0, F.element_at(firsts, -1))


def tile_image_candidate() -> Column:
    direct = strip_ws(F.coalesce(F.nullif(F.col("img_src"), F.lit("")), F.nullif(F.col("img_data_src"), F.lit(""))))
    from_set = F.coalesce(_srcset_last(F.col("img_srcset")), _srcset_last(F.col("img_data_srcset")))
    return F.coalesce(F.when(direct != "", direct), from_set, F.lit(""))


def tile_link() -> Column:
    return F.coalesce(F.col("href"), F.lit(""))


def tile_url() -> Column:
    return hoka_link(tile_link())


def tile_title(url: Column) -> Column:
    def nonblank(c: Column) -> Column:
        return F.when(~is_blank(c), strip_ws(c))
    from_link = strip_tile_prefix(F.col("link_text"))
    from_url = strip_tile_prefix(title_from_url(url))
    return F.coalesce(nonblank(F.col("img_title")), nonblank(F.col("img_alt")),
                      F.when(from_link != "", from_link), F.when(from_url != "", from_url), F.lit(""))


def tile_prices() -> tuple[Column, Column]:
    def first_nonzero(a: Column, b: Column) -> Column:
        return F.when(a.isNotNull() & (a != 0), a).otherwise(b)
    sale = first_nonzero(tile_price_number(F.col("sale_text")), tile_price_number(F.col("sale_alt_text")))
    original = first_nonzero(tile_price_number(F.col("original_text")), tile_price_number(F.col("original_alt_text")))
    return F.coalesce(sale, F.lit(0.0)), F.coalesce(original, sale, F.lit(0.0))


def tile_sizes() -> Column:
    attr = F.col("sizes_attr")
    obj = F.coalesce(strip_ws(attr).startswith("{"), F.lit(False))
    keys = F.map_keys(F.from_json(attr, "map<string,string>", {"allowSingleQuotes": "false"}))
    return F.when(obj, F.coalesce(listed_sizes(keys), empty_strings())).otherwise(empty_strings())


def tile_records(tiles: DataFrame, categories: DataFrame) -> DataFrame:
    """Raw tiles to product records (sizes from the tile only)."""
    url = tile_url()
    sale, original = tile_prices()
    df = tiles.select("page_id", "crawl_id", "category", "position", F.col("pid").alias("id"),
                      url.alias("url"), hoka_image(tile_image_candidate()).alias("image"),
                      sale.alias("price_sale"), original.alias("price_original"), tile_sizes().alias("sizes"),
                      "img_title", "img_alt", "link_text")
    df = df.withColumn("title", tile_title(F.col("url"))).withColumn("brand", F.lit("hoka"))
    return with_category_attributes(df, categories)


def hoka_extra(category: Column, sizes: Column) -> Column:
    return F.to_json(F.struct(F.regexp_replace(category, "^/+", "").alias("category"), sizes.alias("sizes")))


def first_filled(*values: Column) -> Column:
    """The first value that is neither null nor empty."""
    return F.coalesce(*[F.nullif(v, F.lit("")) for v in values])


def named_size(element: Column) -> Column:
    """The size that an element stands for: its value, else what labels it."""
    value = strip_ws(first_filled(element["attr_value"], element["data_value"], element["value"], element["text"]))
    return first_filled(value, strip_ws(first_filled(element["label"], element["title"])))


def detail_sizes(landed: DataFrame) -> DataFrame:
    """Listed sizes of each usable hoka detail page."""
    pages = landed.where((F.col("brand") == "hoka") & (F.col("kind") == "detail") & (F.col("status") < 400))
    parsed = parse_pages(pages.select("page_id", "crawl_id", "url", "status", "body"),
                         html_parse.detail_size_elements, html_parse.DETAIL_SCHEMA)
    return parsed.select("page_id", "crawl_id", "url",
                         listed_sizes(F.transform("size_elements", named_size)).alias("sizes"))


def detail_frontier(tiles: DataFrame) -> DataFrame:
    """Detail pages that tiles without sizes link to, once per crawl."""
    return tiles.where((F.size("sizes") == 0) & (F.col("url") != "")).select("crawl_id", "url").distinct()


def crawl_detail_sizes(landed: DataFrame, wanted: DataFrame) -> DataFrame:
    """Sizes on the detail pages that `wanted` names by crawl and URL; no other page is parsed.

    A page's lowest-numbered row counts; a failed row gives [].
    """
    details = landed.where((F.col("brand") == "hoka") & (F.col("kind") == "detail"))
    w = Window.partitionBy("crawl_id", "url").orderBy("page_id")
    first = (details.select("page_id", "crawl_id", "url").join(broadcast_if_within(wanted), ["crawl_id", "url"], "left_semi")
             .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r"))
    # Moving a body takes far less than parsing it, so beyond the bound a shuffle still pays.
    wanted_pages = broadcast_if_within(first.select("crawl_id", "page_id"), beyond="shuffle_hash")
    parsed = detail_sizes(details.join(wanted_pages, ["crawl_id", "page_id"], "left_semi"))
    return first.join(parsed.select("page_id", F.col("sizes").alias("_detail_sizes")), "page_id", "left") \
        .select("crawl_id", "url", F.coalesce(F.col("_detail_sizes"), empty_strings()).alias("_detail_sizes"))


def backfill_sizes(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Tiles without sizes take those of their detail page in the same crawl."""
    checkpoint_root(records.sparkSession)
    records = records.checkpoint()          # the tiles tell which detail pages to parse
    details = crawl_detail_sizes(landed, detail_frontier(records))
    j = records.join(details, ["crawl_id", "url"], "left")
    sizes = F.when(F.size("sizes") > 0, F.col("sizes")).otherwise(F.coalesce(F.col("_detail_sizes"), empty_strings()))
    return j.withColumn("sizes", sizes).drop("_detail_sizes")


def extract_hoka(landed: DataFrame, categories: DataFrame, dispatched: DataFrame | None = None) -> DataFrame:
    if dispatched is not None:
        landed = of_accepted_crawls(landed.where(F.col("brand") == "hoka"), dispatched)
    records = backfill_sizes(tile_records(raw_tiles(hoka_listing_pages(landed)), categories), landed)
    return records.select("crawl_id", "page_id", "position", "id", "title", "subTitle", "url", "image",
                          "price_sale", "price_original", "gender", "age_group", "brand",
                          hoka_extra(F.col("category"), F.col("sizes")).alias("extra"))


# ---- world balance ------------------------------------------------------------

def wb_pages(landed: DataFrame) -> DataFrame:
    return landed.where((F.col("brand") == "worldbalance") & (F.col("kind") == "listing"))


def max_page_number(landed: DataFrame) -> DataFrame:
    """Page count of each bare collection page: the largest all-digit pagination link text, else 1."""
    bare = wb_pages(landed).where((F.col("page_no") == 0) & (F.col("status") == 200))
    links = parse_pages(bare.select("page_id", "crawl_id", "category", "url", "body"),
                        html_parse.pagination_links, html_parse.PAGINATION_SCHEMA)
    digits = F.transform(F.filter("link_texts", lambda t: t.rlike(r"^[0-9]+\z")), lambda t: t.try_cast("int"))
    return links.select("page_id", "crawl_id", "category", "url",
                        F.coalesce(F.array_max(digits), F.lit(1)).alias("n"))


def page_frontier(page_counts: DataFrame) -> DataFrame:
    w = Window.partitionBy("crawl_id", "category").orderBy("page_id")
    first = page_counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    pages = first.select("crawl_id", "category", "url", F.explode(F.sequence(F.lit(1), F.greatest("n", F.lit(1))))
                         .alias("page_no"))
    return pages.select("crawl_id", "category", "page_no",
                        F.concat(F.col("url"), F.lit("?page="), F.col("page_no").cast("string")).alias("url"))


def with_card_texts(pages: DataFrame) -> DataFrame:
    """Card ids trimmed, and empty text for parts that a card lacks."""
    return pages.withColumn("cards", F.transform("cards", lambda card: F.struct(
        card["position"].alias("position"), strip_ws(card["pid"]).alias("pid"),
        *[F.coalesce(card[c], F.lit("")).alias(c) for c in ("href", "img_src", "title", "price_text")])))


def collection_pages(landed: DataFrame) -> DataFrame:
    """Numbered collection pages (lowest page_id per page) with their parsed cards."""
    rows = wb_pages(landed).where(F.col("page_no") >= 1).select("page_id", "crawl_id", "category", "page_no", "status")
    w = Window.partitionBy("crawl_id", "category", "page_no").orderBy("page_id")
    first = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    # Pages are parsed where they were read; only their small card arrays are joined.
    bodies = wb_pages(landed).where((F.col("page_no") >= 1) & (F.col("status") == 200)) \
        .select("page_id", "crawl_id", "category", "page_no", "status", "url", "body")
    parsed = with_card_texts(parse_pages(bodies, html_parse.collection_cards, html_parse.CARDS_SCHEMA))
    return first.join(parsed.select("page_id", "cards"), "page_id", "left")


def cut_pages(frontier: DataFrame, pages: DataFrame, limits: DataFrame) -> DataFrame:
    """Pages before the first missing, failed or empty one, and within the page limit."""
    j = frontier.select("crawl_id", "category", "page_no") \
        .join(pages, ["crawl_id", "category", "page_no"], "left") \
        .join(limits, "crawl_id", "left")
    bad = (F.col("page_id").isNull() | F.coalesce(F.col("status") != 200, F.lit(True))
           | (F.coalesce(F.size("cards"), F.lit(0)) <= 0)).cast("int")
    # One collection's pages form a small group.
    w = Window.partitionBy("crawl_id", "category").orderBy("page_no").rowsBetween(Window.unboundedPreceding, 0)
    limit = F.coalesce(F.col("num_pages"), F.lit(-1))
    return j.withColumn("_bad", F.max(bad).over(w)) \
        .where((F.col("_bad") == 0) & ((limit < 1) | (F.col("page_no") <= limit))).drop("_bad")


def card_records(pages: DataFrame, categories: DataFrame) -> DataFrame:
    cards = pages.select("page_id", "crawl_id", "category", F.inline("cards"))
    sale, original = card_price_pair(F.col("price_text"))
    df = cards.select("crawl_id", "page_id", "position", "category", F.col("pid").alias("id"), "title",
                      worldbalance_link(F.col("href")).alias("url"), worldbalance_image(F.col("img_src")).alias("image"),
                      sale.alias("price_sale"), original.alias("price_original"), "price_text",
                      F.lit("worldbalance").alias("brand"),
                      F.to_json(F.struct(F.col("category").alias("category_path"))).alias("extra"))
    return with_category_attributes(df, categories)


def pagination_cutoff(landed: DataFrame, dispatched: DataFrame) -> DataFrame:
    """Kept pages of every collection that an accepted request crawled."""
    landed = of_accepted_crawls(landed, dispatched)
    frontier = page_frontier(max_page_number(landed))
    kept = cut_pages(frontier, collection_pages(landed), accepted_crawls(dispatched))
    return kept.select("crawl_id", "category", "page_no", "page_id")


def extract_worldbalance(landed: DataFrame, categories: DataFrame, dispatched: DataFrame) -> DataFrame:
    crawls = accepted_crawls(dispatched)
    landed = of_accepted_crawls(landed, dispatched)
    frontier = page_frontier(max_page_number(landed))
    kept = cut_pages(frontier, collection_pages(landed), crawls)
    return card_records(kept, categories).select("crawl_id", "page_id", "position", *RECORD_COLUMNS)


# ---- nike ---------------------------------------------------------------------

NEXT_DATA = r'(?s)<script id="__NEXT_DATA__"[^>]*>(.*?)</script>'
NEXT_PATH = "$.props.pageProps.initialState.Wall.pageData.next"

PRODUCT_SCHEMA = ("productCode string, copy struct<title: string, subTitle: string>, pdpUrl struct<url: string>, "
                  "colorwayImages struct<portraitURL: string>, "
                  "prices struct<currentPrice: double, initialPrice: double>, "
                  "displayColors struct<colorDescription: string>, featuredAttributes array<string>")


def embedded_api_url(landed: DataFrame) -> DataFrame:
    """The API link of each nike listing page, reset to its first 100 items."""
    listing = landed.where((F.col("brand") == "nike") & (F.col("kind") == "listing"))
    v = F.try_parse_json(F.regexp_extract(F.col("body"), NEXT_DATA, 1))
    node = F.try_variant_get(v, NEXT_PATH, "variant")
    nxt = F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(v, NEXT_PATH, "string"))
    url = F.replace(F.regexp_replace(nxt, r"anchor=\d+", "anchor=0"), F.lit("count=24"), F.lit("count=100"))
    url = F.when(url.startswith("http"), url).otherwise(F.concat(F.lit(NIKE_API_HOST), url))
    out = listing.select("page_id", "crawl_id", "category", "size_label", url.alias("api_url"))
    return out.where(F.col("api_url").isNotNull())


def accepted_replies(landed: DataFrame) -> DataFrame:
    """API replies reached from a listing's embedded link and usable as JSON.

    The links, one per size listing, are broadcast within the bound, so reply bodies stay where they were read.
    """
    links = broadcast_if_within(embedded_api_url(landed).select("crawl_id", F.col("category").alias("_c"),
                                                                F.col("size_label").alias("_s"), "api_url"),
                                beyond="shuffle_hash")
    api = usable_pages(landed.where((F.col("brand") == "nike") & (F.col("kind") == "api")))
    cond = (api["crawl_id"] == links["crawl_id"]) & api["category"].eqNullSafe(links["_c"]) \
        & api["size_label"].eqNullSafe(links["_s"]) & (api["url"] == links["api_url"])
    return api.join(links, cond, "left_semi")


def flatten_products(replies: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per product of each reply, in reply order, with attributes packed into extra."""
    parsed = replies.select("page_id", "crawl_id", "brand", "category", "size_label",
                            F.from_json("body", "productGroupings array<struct<products: array<string>>>")
                            .alias("_doc"))
    products = F.flatten(F.transform(F.coalesce(F.col("_doc.productGroupings"), F.array()),
                                     lambda g: F.coalesce(g["products"], F.array().cast("array<string>"))))
    rows = parsed.select("page_id", "crawl_id", "brand", "category", "size_label",
                         F.posexplode(products).alias("_pos", "_p"))
    # With an option set, even to its default, the optimizer keeps one parse of a product instead of one for each field.
    p = F.from_json(F.col("_p"), PRODUCT_SCHEMA, {"mode": "PERMISSIVE"})
    has_code = F.coalesce(F.array_contains(F.json_object_keys(F.col("_p")), "productCode"), F.lit(False))
    attrs = p["featuredAttributes"]
    flagged = F.coalesce(F.size(attrs) > 0, F.lit(False))
    df = rows.select(
        "page_id", (F.col("_pos") + 1).alias("position"), "crawl_id", "brand", "category", "size_label",
        F.when(has_code, p["productCode"]).otherwise(F.lit("")).alias("id"),
        F.coalesce(p["copy"]["title"], F.lit("")).alias("title"),
        p["copy"]["subTitle"].alias("_sub"),
        F.coalesce(p["pdpUrl"]["url"], F.lit("")).alias("url"),
        F.coalesce(p["colorwayImages"]["portraitURL"], F.lit("")).alias("image"),
        F.coalesce(p["prices"]["currentPrice"], F.lit(0.0)).alias("price_sale"),
        F.coalesce(p["prices"]["initialPrice"], F.lit(0.0)).alias("price_original"),
        F.nullif(p["displayColors"]["colorDescription"], F.lit("")).alias("color"),
        F.when(flagged, F.array_contains(attrs, "BEST_SELLER")).alias("best_seller"),
        F.when(flagged, F.array_contains(attrs, "OUT_OF_STOCK")).alias("out_of_stock"),
    )
    df = with_category_attributes(df, categories).withColumn("subTitle", F.col("_sub")).drop("_sub")
    extra = F.to_json(F.struct(F.col("category").alias("category"), F.array(F.col("size_label")).alias("sizes"),
                               F.col("color").alias("colorDescription"), "best_seller", "out_of_stock"))
    return df.withColumn("brand", F.lit("nike")).withColumn("extra", extra)


def merge_size_variants(flat: DataFrame, categories: DataFrame) -> DataFrame:
    """Fold a crawl's per-size rows of one product into one record with the union of its sizes."""
    cats = categories.where(F.col("brand") == "nike").select(
        F.col("category").alias("_cc"), F.col("ord").alias("_ord"),
        F.transform("size_urls", lambda s: s["label"]).alias("_labels"))
    j = flat.where(F.col("id").isNotNull()).join(broadcast_if_within(cats), F.col("category") == F.col("_cc"), "left")
    order = F.struct(F.coalesce(F.col("_ord"), F.lit(1 << 30)).alias("o"),
                     F.coalesce(F.array_position("_labels", F.col("size_label")), F.lit(1 << 30)).alias("s"),
                     F.col("position").alias("p"), F.col("page_id").alias("g"))
    j = j.withColumn("_order", order)

    def first_present(c: Column) -> Column:
        return F.min_by(c, F.when(c.isNotNull(), F.col("_order")))

    merged = j.groupBy("crawl_id", "id").agg(
        F.min_by(F.struct("title", "subTitle", "url", "image", "gender", "age_group", "brand"), F.col("_order"))
        .alias("_first"),
        F.min("price_sale").alias("price_sale"),
        F.min("price_original").alias("price_original"),
        first_present(F.nullif(F.col("category"), F.lit(""))).alias("_category"),
        F.collect_set("size_label").alias("_sizes"),
        first_present(F.col("color")).alias("_color"),
        first_present(F.col("best_seller")).alias("_best"),
        first_present(F.col("out_of_stock")).alias("_oos"),
    )
    extra = F.to_json(F.struct(F.coalesce(F.col("_category"), F.lit("")).alias("category"),
                               sort_sizes(F.col("_sizes")).alias("sizes"), F.col("_color").alias("colorDescription"),
                               F.col("_best").alias("best_seller"), F.col("_oos").alias("out_of_stock")))
    return merged.select("crawl_id", "id", "_first.title", "_first.subTitle", "_first.url", "_first.image",
                         "price_sale", "price_original", "_first.gender", "_first.age_group", "_first.brand",
                         extra.alias("extra"))


def extract_nike(landed: DataFrame, categories: DataFrame, dispatched: DataFrame) -> DataFrame:
    flat = flatten_products(accepted_replies(_accepted_nike_pages(landed, dispatched)), categories)
    return merge_size_variants(flat, categories)


def union_sources(hoka: DataFrame, worldbalance: DataFrame, nike: DataFrame) -> DataFrame:
    return hoka.unionByName(worldbalance).unionByName(nike, allowMissingColumns=True)


# ---- landing ------------------------------------------------------------------

def crawl_file_location(spark: SparkSession, brand: str) -> Column:
    """`raw/YYYY/MM/DD/<brand>_<category as sent>_extracted.csv`, dated by the request time in UTC."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    day = F.date_format(F.to_utc_timestamp(F.col("requested_at"), tz), "yyyy/MM/dd")
    return F.concat(F.lit("raw/"), day, F.lit(f"/{brand}_"), F.col("_sent_category"), F.lit("_extracted.csv"))


def land_extracted(spark: SparkSession, records: DataFrame, requests: DataFrame, dispatched: DataFrame,
                   brand: str, zone: str, columns: list[str] | None = None) -> tuple[DataFrame, list[int]]:
    """Write one headered CSV per crawl into the raw zone, with the product columns unless others are named.

    Returns the landed files and the accepted crawls of `brand` that produced no
    records: those are errors and get no file.
    """
    wanted = dispatched.where(F.col("accepted") & (F.col("brand") == brand)).select(F.col("request_id").alias("crawl_id"))
    found = wanted.join(records.select("crawl_id").distinct(), "crawl_id", "left_semi")
    # Of this store's crawls that found something, the latest request keeps a path, as in an object store.
    latest = Window.partitionBy("_location").orderBy(F.desc("requested_at"), F.desc("crawl_id"))
    req = (requests.select(F.col("request_id").alias("crawl_id"), F.col("category").alias("_sent_category"), "requested_at")
           .join(found, "crawl_id", "left_semi").withColumn("_location", crawl_file_location(spark, brand))
           .withColumn("_age", F.row_number().over(latest)).where(F.col("_age") == 1).drop("_age"))
    order = F.struct(*[F.col(c) for c in ("page_id", "position") if c in records.columns], F.col("id"))
    # Only the crawls without records (errors, reported by id) come back to the driver.
    empty = sorted(r["crawl_id"] for r in wanted.join(found, "crawl_id", "left_anti").collect())
    if records.limit(1).count() == 0:
        return spark.createDataFrame([], "location string, path string"), empty
    return land_csv(records.join(req, "crawl_id"), zone, F.col("_location"), order, columns), empty


def _extract_and_land(spark: SparkSession, tables: str, brand: str, extract, zone: str | None = None,
                      columns: list[str] | None = None) -> DataFrame:
    landed, categories, dispatched = _inputs(spark, tables)
    checkpoint_root(spark)
    records = extract(landed, categories, dispatched).checkpoint()
    _, empty = land_extracted(spark, records, read_table(spark, tables, "extract_requests"), dispatched, brand,
                              zone or new_work_dir(spark, f"raw-{brand}"), columns)
    if empty:
        log.error("%d %s crawls found no records and have no file: %s", len(empty), brand, empty)
    return records


def extract_hoka_listings_job(spark: SparkSession, tables: str) -> DataFrame:
    """Hoka crawls: tiles with the detail-page size fallback, landed as one raw CSV per crawl."""
    return _extract_and_land(spark, tables, "hoka", extract_hoka)


def extract_nike_listings_job(spark: SparkSession, tables: str) -> DataFrame:
    """Nike crawls: API replies flattened and folded across sizes, landed as one raw CSV per crawl."""
    return _extract_and_land(spark, tables, "nike", extract_nike)


def extract_worldbalance_listings_job(spark: SparkSession, tables: str) -> DataFrame:
    """World Balance crawls: cards of the pages before the first bad one, landed as one raw CSV per crawl."""
    return _extract_and_land(spark, tables, "worldbalance", extract_worldbalance)


def land_all_stores(spark: SparkSession, tables: str, zone: str) -> None:
    """Land every crawl of the three stores in one raw zone; each file also names the crawl that wrote it."""
    for brand, extract in (("hoka", extract_hoka), ("nike", extract_nike), ("worldbalance", extract_worldbalance)):
        _extract_and_land(spark, tables, brand, extract, zone, ["crawl_id", *PRODUCT_COLUMNS])


def landed_records(spark: SparkSession, zone: str) -> DataFrame:
    """The records that a raw zone's files hold, typed as they were extracted, each with its file's path."""
    gender = F.coalesce(F.from_json("gender", "array<string>"), empty_strings())
    return read_raw_csv(spark, zone, zone, scheme="", columns=["crawl_id", *PRODUCT_COLUMNS]).select(
        F.col("source_file").alias("path"), F.col("crawl_id").cast("bigint"), "id", "title", "subTitle", "url", "image",
        F.col("price_sale").cast("double"), F.col("price_original").cast("double"), gender.alias("gender"),
        "age_group", "brand", "extra")


def replay_raw_zone_job(spark: SparkSession, tables: str) -> DataFrame:
    """Land all crawls in a new raw zone, later ones replacing earlier ones at their path, and read the files back."""
    zone = new_work_dir(spark, "raw-zone")
    land_all_stores(spark, tables, zone)
    return landed_records(spark, zone)


# ---- jobs ---------------------------------------------------------------------

def _inputs(spark: SparkSession, tables: str):
    landed = read_table(spark, tables, "landed_pages")
    categories = read_table(spark, tables, "categories")
    dispatched = dispatch_requests(read_table(spark, tables, "extract_requests"), categories)
    return landed, categories, dispatched


def dispatch_extract_requests_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every extraction request validated and resolved."""
    return dispatch_requests(read_table(spark, tables, "extract_requests"), read_table(spark, tables, "categories"))


def category_frontier_job(spark: SparkSession, tables: str) -> DataFrame:
    """The listing URLs each accepted request's crawl must fetch."""
    _, categories, dispatched = _inputs(spark, tables)
    return category_frontier(dispatched, categories)


def scan_landed_pages_job(spark: SparkSession, tables: str) -> DataFrame:
    """The landed responses each store profile may parse."""
    return usable_pages(read_table(spark, tables, "landed_pages"))


def enrich_category_job(spark: SparkSession, tables: str) -> DataFrame:
    """Gender, age group and subtitle of every landed listing page."""
    return enrich_category(read_table(spark, tables, "landed_pages"), read_table(spark, tables, "categories"))


def sort_sizes_job(spark: SparkSession, tables: str) -> DataFrame:
    """Size labels of every category with size listings, in catalog order."""
    cats = read_table(spark, tables, "categories").where(F.size("size_urls") > 0)
    return cats.select("brand", "category", sort_sizes(F.transform("size_urls", lambda s: s["label"])).alias("sizes"))


def _tiles(spark: SparkSession, tables: str) -> DataFrame:
    landed = read_table(spark, tables, "landed_pages")
    return tile_records(raw_tiles(hoka_listing_pages(landed)), read_table(spark, tables, "categories"))


def extract_product_tiles_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every product tile of usable hoka listing pages as a raw record."""
    t = _tiles(spark, tables)
    return t.select("page_id", "position", "id", "title", "subTitle", "url", "image", "price_sale",
                    "price_original", "gender", "age_group", "brand",
                    hoka_extra(F.col("category"), F.col("sizes")).alias("extra"))


def resolve_title_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each hoka tile's display title."""
    return _tiles(spark, tables).select("page_id", "position", "title")


def resolve_image_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each hoka tile's absolute image URL."""
    return _tiles(spark, tables).select("page_id", "position", "image")


def parse_tile_prices_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each hoka tile's sale and original price."""
    return _tiles(spark, tables).select("page_id", "position", "price_sale", "price_original")


def sizes_from_json_keys_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each hoka tile's sizes from its size attribute."""
    return _tiles(spark, tables).select("page_id", "position", "sizes")


def detail_frontier_job(spark: SparkSession, tables: str) -> DataFrame:
    """Detail pages each crawl must fetch: distinct URLs of its tiles without sizes."""
    return detail_frontier(_tiles(spark, tables))


def extract_detail_sizes_job(spark: SparkSession, tables: str) -> DataFrame:
    """Listed sizes of every usable hoka detail page."""
    return detail_sizes(read_table(spark, tables, "landed_pages"))


def backfill_sizes_job(spark: SparkSession, tables: str) -> DataFrame:
    """Tiles with sizes filled from their detail page where the tile had none."""
    landed = read_table(spark, tables, "landed_pages")
    filled = backfill_sizes(_tiles(spark, tables), landed)
    return filled.select("page_id", "position", "sizes", hoka_extra(F.col("category"), F.col("sizes")).alias("extra"))


def usable_collection_cards(landed: DataFrame) -> DataFrame:
    """Parsed cards of every successful numbered World Balance collection page."""
    pages = wb_pages(landed).where((F.col("page_no") >= 1) & (F.col("status") == 200)) \
        .select("page_id", "crawl_id", "category", "page_no", "status", "url", "body")
    return with_card_texts(parse_pages(pages, html_parse.collection_cards, html_parse.CARDS_SCHEMA))


def _wb_cards(spark: SparkSession, tables: str) -> DataFrame:
    landed = read_table(spark, tables, "landed_pages")
    return card_records(usable_collection_cards(landed), read_table(spark, tables, "categories"))


def extract_product_cards_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every product card of usable World Balance collection pages as a raw record."""
    return _wb_cards(spark, tables).select("page_id", "position", *RECORD_COLUMNS)


def parse_price_pair_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each World Balance card's price text and its (sale, original) reading."""
    return _wb_cards(spark, tables).select("page_id", "position", "price_text", "price_sale", "price_original")


def absolutize_urls_job(spark: SparkSession, tables: str) -> DataFrame:
    """Absolute link and image of every hoka tile and World Balance card."""
    landed = read_table(spark, tables, "landed_pages")
    tiles = raw_tiles(hoka_listing_pages(landed)).select(
        "page_id", "position", hoka_link(tile_link()).alias("link"), hoka_image(tile_image_candidate()).alias("image"))
    cards = usable_collection_cards(landed) \
        .select("page_id", F.inline("cards")) \
        .select("page_id", "position", worldbalance_link(F.col("href")).alias("link"),
                worldbalance_image(F.col("img_src")).alias("image"))
    return tiles.unionByName(cards)


def max_page_number_job(spark: SparkSession, tables: str) -> DataFrame:
    """Page count of every bare World Balance collection page."""
    return max_page_number(read_table(spark, tables, "landed_pages")).drop("url")


def page_frontier_job(spark: SparkSession, tables: str) -> DataFrame:
    """Numbered page URLs of every World Balance collection."""
    return page_frontier(max_page_number(read_table(spark, tables, "landed_pages")))


def pagination_cutoff_job(spark: SparkSession, tables: str) -> DataFrame:
    """Collection pages kept before the first failed or empty page, within the page limit."""
    landed, _, dispatched = _inputs(spark, tables)
    return pagination_cutoff(landed, dispatched)


def extract_embedded_api_url_job(spark: SparkSession, tables: str) -> DataFrame:
    """The API link embedded in every nike size listing page."""
    return embedded_api_url(read_table(spark, tables, "landed_pages"))


def _accepted_nike_pages(landed: DataFrame, dispatched: DataFrame) -> DataFrame:
    return of_accepted_crawls(landed.where(F.col("brand") == "nike"), dispatched)


def flatten_product_json_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per-product rows of every nike API reply the extraction accepts."""
    landed, categories, dispatched = _inputs(spark, tables)
    flat = flatten_products(accepted_replies(_accepted_nike_pages(landed, dispatched)), categories)
    return flat.select("page_id", "position", "crawl_id", "category", "size_label", *RECORD_COLUMNS)


def merge_size_variants_job(spark: SparkSession, tables: str) -> DataFrame:
    """One nike record per crawl and product with the union of its sizes."""
    landed, categories, dispatched = _inputs(spark, tables)
    flat = flatten_products(accepted_replies(_accepted_nike_pages(landed, dispatched)), categories)
    return merge_size_variants(flat, categories)


def extract_hoka_records(spark: SparkSession, tables: str) -> DataFrame:
    landed, categories, dispatched = _inputs(spark, tables)
    return extract_hoka(landed, categories, dispatched)


def extract_worldbalance_records(spark: SparkSession, tables: str) -> DataFrame:
    landed, categories, dispatched = _inputs(spark, tables)
    return extract_worldbalance(landed, categories, dispatched)


def extract_nike_records(spark: SparkSession, tables: str) -> DataFrame:
    landed, categories, dispatched = _inputs(spark, tables)
    return extract_nike(landed, categories, dispatched)


def union_sources_job(spark: SparkSession, tables: str) -> DataFrame:
    """Records of all three stores in one table aligned by column name."""
    landed, categories, dispatched = _inputs(spark, tables)
    return union_sources(extract_hoka(landed, categories, dispatched),
                         extract_worldbalance(landed, categories, dispatched),
                         extract_nike(landed, categories, dispatched))


def pack_extra_job(spark: SparkSession, tables: str) -> DataFrame:
    """The packed attribute text of every extracted record of the three stores."""
    landed, categories, dispatched = _inputs(spark, tables)
    records = union_sources(extract_hoka(landed, categories, dispatched),
                            extract_worldbalance(landed, categories, dispatched),
                            extract_nike(landed, categories, dispatched))
    return records.select("crawl_id", "brand", "page_id", "position", "id", "extra")


# Reference SQL (DuckDB, tables as views).
DISPATCH_EXTRACT_REQUESTS_SQL = r"""
WITH names AS (
  SELECT name, min(key) AS key FROM (
    SELECT lower(category) AS name, category AS key FROM categories WHERE brand = 'nike'
    UNION ALL
    SELECT lower(alias) AS name, category AS key FROM categories WHERE brand = 'nike' AND alias IS NOT NULL)
  GROUP BY name),
r AS (
  SELECT request_id, coalesce(lower(brand), 'adidas') AS brand, category AS sent, pages, lower(category) AS low,
    CASE WHEN pages IS NULL THEN -1
         WHEN regexp_full_match(trim(pages), '[+-]?[0-9]+') THEN TRY_CAST(trim(pages) AS INTEGER) END AS num
  FROM extract_requests),
j AS (SELECT r.*, names.key FROM r LEFT JOIN names ON r.low = names.name),
e AS (
  SELECT *, CASE WHEN pages IS NOT NULL AND num IS NULL THEN 'pages_invalid'
                 WHEN sent IS NULL OR sent = '' THEN 'category_missing'
                 WHEN brand NOT IN ('hoka', 'nike', 'worldbalance') THEN 'brand_unknown'
                 WHEN brand = 'nike' AND low <> 'all' AND key IS NULL THEN 'category_unknown' END AS error
  FROM j)
SELECT request_id, brand,
  CASE WHEN sent IS NULL OR sent = '' THEN NULL WHEN low = 'all' THEN 'all' WHEN brand = 'nike' THEN key
       ELSE sent END AS category,
  num AS num_pages, error IS NULL AS accepted, error
FROM e
"""

SORT_SIZES_SQL = r"""
SELECT brand, category,
  list_transform(list_sort(list_transform(list_distinct(list_transform(size_urls, lambda s: s.label)),
    lambda x: {'n': coalesce(TRY_CAST(split_part(x, ' ', 1) AS DOUBLE), CAST('inf' AS DOUBLE)), 'l': x})),
    lambda s: s.l) AS sizes
FROM categories WHERE len(size_urls) > 0
"""
