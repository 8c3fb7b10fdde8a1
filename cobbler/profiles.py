"""Store profiles: what differs between the three stores the catalog reads.

A profile is frozen configuration: hosts for making links absolute, the price
policy its cleaner applies, and the quality suite it must pass.  Column rules
take the profile as a column so one plan can clean files of every store.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class StoreProfile:
    name: str
    clip_negative_prices: bool
    original_price_fallback: bool
    suite: tuple[str, ...]


HOKA = StoreProfile(
    name="hoka",
    clip_negative_prices=False,
    original_price_fallback=True,
    suite=("required_columns", "prices_numeric", "no_missing_ids", "gender_is_list",
           "extra_valid_json"),
)
NIKE = StoreProfile(
    name="nike",
    clip_negative_prices=True,
    original_price_fallback=True,
    suite=("required_columns", "prices_ok", "gender_is_list", "extra_valid"),
)
WORLDBALANCE = StoreProfile(
    name="worldbalance",
    clip_negative_prices=True,
    original_price_fallback=False,
    suite=("price_nulls", "price_non_negative", "gender_list", "subtitle_and_extra",
           "extra_valid_json", "duplicate_ids"),
)

BY_NAME = {p.name: p for p in (HOKA, NIKE, WORLDBALANCE)}

# Store hosts used to make links and images absolute and to build listing URLs.
HOKA_HOST = "https://shop-h.example.com"
HOKA_LOCALE_BASE = "https://shop-h.example.com/en-xx"
WORLDBALANCE_HOST = "https://shop-w.example.com"
WORLDBALANCE_COLLECTIONS = "https://shop-w.example.com/collections"
NIKE_SITE_BASE = "https://www.shop-n.example.com/xx"
NIKE_API_HOST = "https://api.shop-n.example.net"
