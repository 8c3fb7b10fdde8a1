"""Price rules: reading numeric cells and each profile's price policy."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from cobbler.functions.text import strip_ws

# A price cell counts as a number only if it matches this pattern once trimmed;
# `NaN`, `inf`, `12d`, thousands separators and currency signs all read as 0.
NUMBER_CELL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def number_or_null(c: Column) -> Column:
    t = strip_ws(c)
    return F.when(t.rlike(NUMBER_CELL), t.try_cast("double"))


def number_or_zero(c: Column) -> Column:
    return F.coalesce(number_or_null(c), F.lit(0.0))


def clips_negatives(profile: Column) -> Column:
    return profile.isin("nike", "worldbalance")


def falls_back_to_sale(profile: Column) -> Column:
    return profile.isin("hoka", "nike")


def coerce_prices(sale: Column, original: Column, profile: Column) -> tuple[Column, Column]:
    """Numeric (sale, original) under the profile's policy.

    Junk and nulls become 0; nike and worldbalance raise negatives to 0; hoka
    and nike give an original price of 0 or less the sale price.
    """
    s = number_or_zero(sale)
    o = number_or_zero(original)
    clip = F.coalesce(clips_negatives(profile), F.lit(False))
    s = F.when(clip, F.greatest(s, F.lit(0.0))).otherwise(s)
    o = F.when(clip, F.greatest(o, F.lit(0.0))).otherwise(o)
    fallback = F.coalesce(falls_back_to_sale(profile), F.lit(False))
    o = F.when(fallback & (o <= 0), s).otherwise(o)
    return s, o


# Hoka tiles: the first run of digits and commas (with optional decimals).
TILE_NUMBER = r"[\d,]+(?:\.\d+)?"
# World Balance cards: amounts with thousands separators and cents.
CARD_MONEY = r"\d{1,3}(?:,\d{3})*\.\d{2}"


def tile_price_number(text: Column) -> Column:
    """Number in a tile price element's text, or null when there is none."""
    m = F.regexp_extract(F.replace(text, F.lit("₱"), F.lit("")), TILE_NUMBER, 0)
    return F.when(text.isNotNull() & (text != ""), F.replace(m, F.lit(","), F.lit("")).try_cast("double"))


def card_price_pair(text: Column) -> tuple[Column, Column]:
    """(sale, original) from a card's price text: first amount original, second sale."""
    nums = F.transform(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(CARD_MONEY), 0),
        lambda m: F.replace(m, F.lit(","), F.lit("")).try_cast("double"),
    )
    n = F.size(nums)
    first = F.get(nums, 0)
    second = F.get(nums, 1)
    sale = F.when(n >= 2, second).when(n == 1, first).otherwise(F.lit(0.0))
    original = F.when(n >= 1, first).otherwise(F.lit(0.0))
    return sale, original
