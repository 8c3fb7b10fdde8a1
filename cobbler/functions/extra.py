"""The `extra` attribute text: strict parsing, normalization and validation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from cobbler.functions.sizes import in_size_list
from cobbler.functions.text import strip_ws

_STRICT = {"allowSingleQuotes": "false"}


def parses_as_json(c: Column) -> Column:
    """Strict JSON: one value and nothing after it (single quotes and NaN rejected).

    The parser stops after the first value.  Only a text that is one whole value can
    stand both as an element of a list and as a value of an object.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"value":'), c, F.lit("}")))
    return F.coalesce(listed.isNotNull() & named.isNotNull(), F.lit(False))


def is_json_object(c: Column) -> Column:
    return parses_as_json(c) & F.coalesce(strip_ws(c).startswith("{"), F.lit(False))


def _fields(c: Column) -> Column:
    return F.from_json(c, "category string, sizes string", _STRICT)


def _size_texts(sizes_json: Column) -> Column:
    return F.when(
        F.coalesce(strip_ws(sizes_json).startswith("["), F.lit(False)),
        F.from_json(sizes_json, "array<string>", _STRICT),
    )


def normalize_extra(c: Column, profile: Column) -> Column:
    """Force `extra` to exactly {"category": text, "sizes": [text, ...]}.

    Anything but a strict JSON object gives "" and [].  Sizes keep their order
    and repeats; hoka also trims the category and keeps only listed sizes.
    """
    obj = is_json_object(c)
    f = _fields(c)
    category = F.when(obj, F.coalesce(f["category"], F.lit(""))).otherwise(F.lit(""))
    sizes = F.coalesce(F.when(obj, _size_texts(f["sizes"])), F.array().cast("array<string>"))
    hoka = profile == "hoka"
    category = F.when(hoka, strip_ws(category)).otherwise(category)
    sizes = F.when(hoka, F.filter(sizes, in_size_list)).otherwise(sizes)
    return F.to_json(F.struct(category.alias("category"), sizes.alias("sizes")))


def extra_is_valid(c: Column, rule: Column) -> Column:
    """Validity of a non-null extra under a profile rule.

    worldbalance: it parses; nike: it is an object with keys category and sizes;
    hoka: also sizes is a list of listed sizes.
    """
    keys = F.json_object_keys(F.when(is_json_object(c), c))
    has_keys = F.coalesce(F.array_contains(keys, "category") & F.array_contains(keys, "sizes"), F.lit(False))
    sizes = _size_texts(_fields(F.when(is_json_object(c), c))["sizes"])
    sizes_ok = F.coalesce(F.forall(sizes, lambda x: F.coalesce(in_size_list(x), F.lit(False))), F.lit(False))
    return (
        F.when(rule == "hoka", has_keys & sizes_ok)
        .when(rule == "nike", has_keys)
        .otherwise(parses_as_json(c))
    )
