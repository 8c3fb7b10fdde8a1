"""Golden cases for the column rules (prices, titles, genders, extra, sizes)."""

import json

from pyspark.sql import functions as F

from cobbler.functions.extra import extra_is_valid, normalize_extra
from cobbler.functions.gender import decode_gender, normalize_gender, union_genders
from cobbler.functions.prices import card_price_pair, coerce_prices, tile_price_number
from cobbler.functions.sizes import listed_sizes, sort_sizes
from cobbler.functions.text import clean_title, strip_tile_prefix, title_from_url
from cobbler.plans.cleaning import apparel_keep


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_coerce_prices_per_profile(spark):
    df = spark.createDataFrame([("-5", "x"), ("100", "0"), ("1,299.00", None), (" 12 ", "NaN"), ("12d", "+3.5e1")],
                               "s string, o string")
    out = {}
    for p in ("hoka", "nike", "worldbalance"):
        s, o = coerce_prices(F.col("s"), F.col("o"), F.lit(p))
        out[p] = [tuple(r) for r in df.select(s, o).collect()]
    assert out["hoka"] == [(-5.0, -5.0), (100.0, 100.0), (0.0, 0.0), (12.0, 12.0), (0.0, 35.0)]
    assert out["nike"] == [(0.0, 0.0), (100.0, 100.0), (0.0, 0.0), (12.0, 12.0), (0.0, 35.0)]
    assert out["worldbalance"] == [(0.0, 0.0), (100.0, 0.0), (0.0, 0.0), (12.0, 0.0), (0.0, 35.0)]


def test_apparel_keywords(spark):
    df = spark.createDataFrame([("Rain Jacket", None), ("Escape Run", None), ("Dri-FIT Runner", None),
                                (None, None), ("Run", "Backpack")], "title string, subTitle string")
    assert [r[0] for r in df.select(apparel_keep()).collect()] == [False, False, True, True, False]


def test_clean_title(spark):
    cases = {"MEN'S Ridge 2": "Ridge 2", "Kid Trail": "Trail", "Kids' Trail": "Kids' Trail",
             "Men’s Ridge": "Men’s Ridge", " Kids  Fjord  2 ": "Fjord 2", None: None}
    for k, v in cases.items():
        assert one(spark, clean_title(F.col("v")), k) == v


def test_title_from_url(spark):
    assert one(spark, title_from_url(F.col("v")), "https://shop.example.com/p/ridge-8x-gtx/007.html?c=1") == "Ridge 8X Gtx"
    assert one(spark, title_from_url(F.col("v")), "https://h.example.com/p/élan-mid") == "Élan Mid"
    assert one(spark, title_from_url(F.col("v")), "x.html") == "X.Html"
    assert one(spark, title_from_url(F.col("v")), "") == ""


def test_tile_prefix(spark):
    assert one(spark, strip_tile_prefix(F.col("v")), "Women’s Fénix ") == "Fénix"
    assert one(spark, strip_tile_prefix(F.col("v")), "Kids' Trail") == "Trail"


def test_decode_and_normalize_gender(spark):
    df = spark.createDataFrame([("['Male', \"female\"]",), ("[]",), (" Unisex",), ("  ",), (None,),
                                ("['male', 'female', 'unisex']",)], "g string")
    decoded = df.select(decode_gender(F.col("g")).alias("d"))
    assert [r[0] for r in decoded.collect()] == [["Male", "female"], [], [" Unisex"], None, None,
                                                ["male", "female", "unisex"]]
    hoka = [r[0] for r in decoded.select(normalize_gender(F.col("d"), F.lit("hoka"))).collect()]
    nike = [r[0] for r in decoded.select(normalize_gender(F.col("d"), F.lit("nike"))).collect()]
    assert hoka[0] == ["male", "female"] and nike[0] == ["unisex"]
    assert nike[5] == ["male", "female", "unisex"] and nike[3] == []


def test_union_genders(spark):
    df = spark.createDataFrame([(["male"],), (["female"],), (["unisex"],)], "g array<string>")
    assert df.agg(union_genders(F.collect_set("g"))).first()[0] == ["unisex"]
    df2 = spark.createDataFrame([(["male"],), (["male", "unisex"],)], "g array<string>")
    assert df2.agg(union_genders(F.collect_set("g"))).first()[0] == ["male", "unisex"]


def test_normalize_extra(spark):
    raw = '{"category":" a ","sizes":[7,7.0,"14","7"],"x":1}'
    hoka = json.loads(one(spark, normalize_extra(F.col("v"), F.lit("hoka")), raw))
    nike = json.loads(one(spark, normalize_extra(F.col("v"), F.lit("nike")), raw))
    assert hoka == {"category": "a", "sizes": ["7", "7"]}
    assert nike == {"category": " a ", "sizes": ["7", "7.0", "14", "7"]}
    for bad in ("{bad", None, "[1]", "{'category': 'a', 'sizes': []}", "5", '{"category":null,"sizes":"7"}'):
        assert json.loads(one(spark, normalize_extra(F.col("v"), F.lit("nike")), bad)) == {"category": "", "sizes": []}


def test_extra_validity_rules(spark):
    cases = {'{"category_path":"/pe"}': (True, False, False), '{"category":"a","sizes":["14"]}': (True, True, False),
             '{"category":"a","sizes":["7","9.5"]}': (True, True, True), "{'a': 1}": (False, False, False)}
    for text, expected in cases.items():
        got = tuple(one(spark, extra_is_valid(F.col("v"), F.lit(r)), text) for r in ("worldbalance", "nike", "hoka"))
        assert got == expected, text


def test_sort_sizes(spark):
    got = one(spark, sort_sizes(F.col("v")), ["11 C", "1 Y", "10.5 C", "1 Y"], "v array<string>")
    assert got == ["1 Y", "10.5 C", "11 C"]
    assert one(spark, listed_sizes(F.col("v")), ["10", "7.5", "14", "x", "7.5"], "v array<string>") == ["7.5", "10"]


def test_price_texts(spark):
    assert one(spark, tile_price_number(F.col("v")), "₱1,250.50") == 1250.5
    assert one(spark, tile_price_number(F.col("v")), "Free") is None
    for text, pair in {"₱999.00": (999.0, 999.0), "2499.00": (499.0, 499.0), "Sold out": (0.0, 0.0),
                       "Regular ₱2,499.00 Sale ₱1,999.00 Save ₱500.00": (1999.0, 2499.0)}.items():
        s, o = card_price_pair(F.col("v"))
        r = spark.createDataFrame([(text,)], "v string").select(s, o).first()
        assert tuple(r) == pair, text
