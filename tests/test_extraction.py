"""Page parsing golden cases: tiles, detail sizes, cards, pagination, the nike API path.

Every page body below is invented for the test.
"""

import datetime as dt
import json
import re
from pathlib import Path

import pytest

from cobbler.operators import html_parse
from cobbler.plans import extraction as X
from cobbler.streaming.page_extraction import current_records, land_pages, start_page_extraction
from cobbler.workspace import new_work_dir

LANDED = ("page_id bigint, crawl_id bigint, brand string, kind string, category string, size_label string, "
          "page_no int, url string, status int, content_type string, body string, fetched_at timestamp")
TS = dt.datetime(2025, 3, 1, 12, 0)

TILE = """<main>
<div class="product" data-pid="007" data-all-sizes="{&quot;10&quot;:1,&quot;7.5&quot;:1,&quot;14&quot;:1}">
  <img class="tile-image" alt="" srcset="//cdn.example.com/s.png 1x, //cdn.example.com/l.png 2x">
  <a class="js-pdp-link" href="/p/ridge-2/007.html"><span class="product-group">New</span> Men’s Ridge 2</a>
  <span class="sales">₱7,495.00</span> <span class="original-price">₱8,995.00</span>
</div>
<div class="product" data-pid="">ignored</div>
<div class="product" data-pid="008">
  <a class="js-pdp-link" href="p/ember-lite/008.html">  </a>
  <span class="sales">₱0</span><span class="price-sales">₱1,250.50</span>
<div class="product" data-pid="009"><img class="tile-image" title=" Nested "></div>
</main>"""

DETAIL = ('<div data-attr="size"><button data-attr-value="9">x</button><span>8/9.5</span>'
          '<a aria-label="6.5"></a><option value=" ">10</option></div>')

CARDS = """<div class="grid__item" data-product-id=" 42 ">
  <a class="grid-product__link" href="/products/court"><img class="grid-product__image" src="//cdn.example.com/c.jpg">
    <div class="grid-product__title">Court</div>
    <div class="grid-product__price">Regular ₱2,499.00 Sale ₱1,999.00 Save ₱500.00</div></a>
</div>
<div class="pagination"><a>2</a><a>3</a><a> 4</a><a>Next</a></div>"""

NEXT = ('<script id="__NEXT_DATA__" type="application/json">{"props":{"pageProps":{"initialState":{"Wall":'
        '{"pageData":{"next":"/wall?anchor=24&count=24"}}}}}}</script>')


def page(pid, crawl, brand, kind, category, body, status=200, url="u", page_no=1, size=None, ctype="text/html"):
    return (pid, crawl, brand, kind, category, size, page_no, url, status, ctype, body, TS)


@pytest.fixture(scope="module")
def categories(spark, tables):
    from cobbler.tables import read_table
    return read_table(spark, tables, "categories")


def test_hoka_tiles(spark, categories):
    landed = spark.createDataFrame([page(1, 1, "hoka", "listing", "/men-run-road", TILE)], LANDED)
    rows = X.tile_records(X.raw_tiles(X.hoka_listing_pages(landed)), categories).orderBy("position").collect()
    assert [r["id"] for r in rows] == ["007", "008", "009"]
    first = rows[0]
    assert first["title"] == "Ridge 2"
    assert first["image"] == "https://cdn.example.com/l.png"
    assert (first["price_sale"], first["price_original"]) == (7495.0, 8995.0)
    assert first["sizes"] == ["7.5", "10"]
    assert first["url"] == "https://shop-h.example.com/p/ridge-2/007.html"
    assert first["subTitle"] == "road" and first["gender"] == ["male"]
    second = rows[1]
    assert (second["price_sale"], second["price_original"]) == (1250.5, 1250.5)
    assert second["url"] == "https://shop-h.example.com/en-xx/p/ember-lite/008.html"
    # Tile 008 is never closed, so it contains tile 009 and finds that tile's image first.
    assert second["title"] == "Nested"
    assert rows[2]["title"] == "Nested"


def test_detail_sizes_and_backfill(spark, categories):
    landed = spark.createDataFrame([
        page(1, 1, "hoka", "listing", "/men-run-road", TILE),
        page(2, 1, "hoka", "detail", None, DETAIL, url="https://shop-h.example.com/en-xx/p/ember-lite/008.html",
             page_no=None),
        page(3, 1, "hoka", "detail", None, "", status=503, url="https://shop-h.example.com/en-xx/p/ember-lite/008.html",
             page_no=None),
    ], LANDED)
    sizes = X.detail_sizes(landed).collect()
    assert [r["sizes"] for r in sizes] == [["6.5", "9"]]
    out = {r["id"]: json.loads(r["extra"]) for r in X.extract_hoka(landed, categories).collect()}
    assert out["007"]["sizes"] == ["7.5", "10"]
    assert out["008"] == {"category": "men-run-road", "sizes": ["6.5", "9"]}
    assert out["009"]["sizes"] == []


def test_cards_and_pages(spark, categories):
    landed = spark.createDataFrame([
        page(10, 3, "worldbalance", "listing", "/run-m", CARDS, page_no=0, url="https://shop-w.example.com/collections/run-m"),
        page(11, 3, "worldbalance", "listing", "/run-m", CARDS, page_no=1),
        page(12, 3, "worldbalance", "listing", "/run-m", "<p>none</p>", page_no=2),
        page(13, 3, "worldbalance", "listing", "/run-m", CARDS, page_no=3),
    ], LANDED)
    counts = X.max_page_number(landed).collect()
    assert [r["n"] for r in counts] == [3]
    frontier = X.page_frontier(X.max_page_number(landed)).orderBy("page_no").collect()
    assert [r["url"] for r in frontier][-1] == "https://shop-w.example.com/collections/run-m?page=3"
    requests = spark.createDataFrame([(3, "worldbalance", "all", "-1", TS)],
                                     "request_id bigint, brand string, category string, pages string, requested_at timestamp")
    dispatched = X.dispatch_requests(requests, categories)
    rows = X.extract_worldbalance(landed, categories, dispatched).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["id"], r["title"], r["price_sale"], r["price_original"]) == ("42", "Court", 1999.0, 2499.0)
    assert r["url"] == "https://shop-w.example.com/products/court"
    assert r["image"] == "https://cdn.example.com/c.jpg"
    assert json.loads(r["extra"]) == {"category_path": "/run-m"}


def test_pages_of_rejected_requests_are_left_out(spark, categories):
    landed = spark.createDataFrame(
        [page(10 * crawl + i, crawl, "worldbalance", "listing", "/run-m", CARDS, page_no=i) for crawl in (5, 6, 7) for i in (0, 1)], LANDED)
    requests = spark.createDataFrame([(5, "worldbalance", "all", "-1", TS), (6, "worldbalance", "all", "many", TS), (7, None, "all", "-1", TS)],
                                     "request_id bigint, brand string, category string, pages string, requested_at timestamp")
    kept = X.pagination_cutoff(landed, X.dispatch_requests(requests, categories)).collect()
    assert [(r["crawl_id"], r["page_no"]) for r in kept] == [(5, 1)]


@pytest.mark.parametrize("limit,expected", [(-1, [1, 2]), (0, [1, 2]), (1, [1])])
def test_pagination_cutoff_limits(spark, limit, expected):
    landed = spark.createDataFrame(
        [page(20, 5, "worldbalance", "listing", "/run-m", '<div class="pagination"><a>4</a></div>', page_no=0)]
        + [page(20 + i, 5, "worldbalance", "listing", "/run-m", CARDS if i != 3 else "<p/>", page_no=i)
           for i in range(1, 5)], LANDED)
    limits = spark.createDataFrame([(5, limit, True)], "request_id bigint, num_pages int, accepted boolean")
    kept = X.pagination_cutoff(landed, limits).orderBy("page_no").collect()
    assert [r["page_no"] for r in kept] == expected


def test_nike_api_path(spark, categories):
    api_url = "https://api.shop-n.example.net/wall?anchor=0&count=100"
    reply = {"productGroupings": [{"products": [
        {"productCode": "A1", "copy": {"title": "Run"}, "prices": {"currentPrice": 90, "initialPrice": 120},
         "displayColors": {"colorDescription": ""}, "featuredAttributes": ["BEST_SELLER"]},
        {"copy": None}]}, {"products": None}]}
    reply2 = {"productGroupings": [{"products": [
        {"productCode": "A1", "copy": {"title": "Run 9"}, "prices": {"currentPrice": 100, "initialPrice": 110},
         "displayColors": {"colorDescription": "Black"}}]}]}
    landed = spark.createDataFrame([
        page(1, 2, "nike", "listing", "m-shoes", NEXT, size="10 US"),
        page(2, 2, "nike", "api", "m-shoes", json.dumps(reply), url=api_url, size="10 US", ctype="application/json"),
        page(3, 2, "nike", "listing", "m-shoes", NEXT, size="9 US"),
        page(4, 2, "nike", "api", "m-shoes", json.dumps(reply2), url=api_url, size="9 US", ctype="application/json"),
        page(5, 2, "nike", "api", "m-shoes", "{trunc", url=api_url, size="8 US", ctype="application/json"),
    ], LANDED)
    urls = X.embedded_api_url(landed).collect()
    assert {r["api_url"] for r in urls} == {api_url}
    flat = X.flatten_products(X.accepted_replies(landed), categories).orderBy("page_id", "position").collect()
    assert [(r["page_id"], r["position"], r["id"]) for r in flat] == [(2, 1, "A1"), (2, 2, ""), (4, 1, "A1")]
    assert json.loads(flat[0]["extra"]) == {"category": "m-shoes", "sizes": ["10 US"], "best_seller": True,
                                            "out_of_stock": False}
    merged = {r["id"]: r for r in X.merge_size_variants(X.flatten_products(X.accepted_replies(landed), categories),
                                                          categories).collect()}
    a1 = merged["A1"]
    assert (a1["price_sale"], a1["price_original"]) == (90.0, 110.0)
    assert a1["title"] == "Run 9"
    assert json.loads(a1["extra"]) == {"category": "m-shoes", "sizes": ["9 US", "10 US"], "colorDescription": "Black",
                                       "best_seller": True, "out_of_stock": False}


def test_dispatch(spark, categories):
    requests = spark.createDataFrame([
        (1, " Hoka", "all", "-1"), (2, "NIKE", "/M-FOOTWEAR-Q7X2", " 3 "), (3, None, "all", "x"),
        (4, "nike", "boots", None), (5, "worldbalance", "", "1"), (6, "adidas", "all", "2"),
        (7, "hoka", "/men-hike", None)],
        "request_id bigint, brand string, category string, pages string")
    out = {r["request_id"]: r for r in X.dispatch_requests(requests, categories).collect()}
    assert out[1]["error"] == "brand_unknown"
    assert (out[2]["category"], out[2]["num_pages"], out[2]["accepted"]) == ("m-shoes", 3, True)
    assert out[3]["error"] == "pages_invalid" and out[3]["num_pages"] is None and out[3]["brand"] == "adidas"
    assert out[4]["error"] == "category_unknown" and out[4]["category"] is None and out[4]["num_pages"] == -1
    assert out[5]["error"] == "category_missing"
    assert out[6]["error"] == "brand_unknown"
    assert out[7]["accepted"]
    frontier = X.category_frontier(X.dispatch_requests(requests, categories), categories).collect()
    nike = sorted((r["seq"], r["size_label"]) for r in frontier if r["request_id"] == 2)
    assert nike[0] == (1, "7 US") and len(nike) == 8
    assert [r["url"] for r in frontier if r["request_id"] == 7] == [
        "https://shop-h.example.com/en-xx/men-hike/?sz=200"]


def test_only_wanted_detail_pages_are_parsed(spark):
    landed = spark.createDataFrame([page(1, 1, "hoka", "detail", None, DETAIL, url="a"), page(2, 1, "hoka", "detail", None, DETAIL, url="b"),
                                    page(3, 1, "hoka", "detail", None, "", status=500, url="c"), page(4, 1, "hoka", "detail", None, DETAIL, url="c"),
                                    page(5, 2, "hoka", "detail", None, DETAIL, url="a")], LANDED)
    wanted = spark.createDataFrame([(1, "a"), (1, "c"), (1, "d")], "crawl_id bigint, url string")
    found = {(r["crawl_id"], r["url"]): r["_detail_sizes"] for r in X.crawl_detail_sizes(landed, wanted).collect()}
    assert found.keys() == {(1, "a"), (1, "c")} and found[1, "a"] and found[1, "c"] == []


def test_usable_responses_by_store(spark):
    rows = [("hoka", "listing", 399, "text/html", "x", True), ("hoka", "detail", 400, "text/html", "x", False), ("hoka", "listing", None, "text/html", "x", False),
            ("worldbalance", "listing", 200, "text/html", "x", True), ("worldbalance", "listing", 204, "text/html", "x", False),
            ("worldbalance", "listing", None, "text/html", "x", False), ("nike", "listing", 500, "text/html", "x", True),
            ("nike", "api", 200, "application/json", "{}", True), ("nike", "api", 200, "text/html; x", "{}", False),
            ("nike", "api", 200, "application/json", "{cut", False), ("other", "listing", 200, "text/html", "x", False)]
    landed = spark.createDataFrame([page(i, 1, b, k, None, body, status=s, ctype=c) for i, (b, k, s, c, body, _) in enumerate(rows)], LANDED)
    assert {r["page_id"] for r in X.usable_pages(landed).collect()} == {i for i, r in enumerate(rows) if r[-1]}


def test_detail_frontier_lists_each_page_once(spark):
    tiles = spark.createDataFrame([(1, "a", []), (1, "a", []), (1, "b", ["9"]), (1, "", []), (2, "a", [])], "crawl_id bigint, url string, sizes array<string>")
    assert sorted(tuple(r) for r in X.detail_frontier(tiles).collect()) == [(1, "a"), (2, "a")]


def test_many_landed_crawls_share_folders(spark, categories):
    work = new_work_dir(spark, "test")
    landing, root, checkpoint = (f"{work}/{name}" for name in ("landing", "records", "checkpoint"))
    requests = spark.createDataFrame([(i, "hoka", "all", "-1", TS) for i in range(40)],
                                     "request_id bigint, brand string, category string, pages string, requested_at timestamp")
    tile = '<div class="product" data-pid="{}"></div>'
    # Crawl 3 lands in both batches, so its first page is read again and its records are replaced.
    for pages in ([(i, i) for i in range(30)], [(i, i) for i in range(30, 40)] + [(100, 3)]):
        land_pages(spark.createDataFrame([page(p, crawl, "hoka", "listing", "/x", tile.format(p)) for p, crawl in pages], LANDED).coalesce(2), landing)
        start_page_extraction(spark, landing, categories, requests, root, checkpoint).awaitTermination()
    found = sorted((r["crawl_id"], r["page_id"], r["id"]) for r in current_records(spark, root).collect())
    assert found == sorted([(i, i, str(i)) for i in range(40)] + [(3, 100, "100")])
    folders = [f for top in (landing, f"{root}/units") for f in Path(top.removeprefix("file:")).rglob("*") if f.is_dir()]
    assert len(folders) <= 2


def test_plain_tags_are_read_as_all_others(monkeypatch):
    bodies = [TILE, DETAIL, CARDS, NEXT, '<DIV Class="a b" x="1&amp;2" x="">t<br/><p a=b c>u</P ></div ><title><b>&lt;</title><p x="a>b"y="c">', '<script>"<div>"</script><a b="c', "</b><a>&amp", ""]

    def tree(n):
        return n if isinstance(n, str) else (n.tag, n.attrs, n.classes, [tree(c) for c in n.children])

    quick = [tree(html_parse.parse_html(b)) for b in bodies]
    for name in ("PLAIN_START", "PLAIN_END"):
        monkeypatch.setattr(html_parse, name, re.compile("(?!)"))
    assert quick == [tree(html_parse.parse_html(b)) for b in bodies]
