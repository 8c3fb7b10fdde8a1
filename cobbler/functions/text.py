"""Text rules: white space, gender prefixes, titles derived from URLs."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode-aware white space; `(?U)` makes `\s` cover no-break spaces too.
WHITE_SPACE_RUN = r"(?U)\s+"

# Leading gender words.  Tile titles accept curly apostrophes and a bare "Kids'";
# the cleaner accepts only straight apostrophes.
TILE_TITLE_PREFIX = r"(?iU)^\s*(men['’]s|women['’]s|kids['’]?|kid['’]s)\s+"
CLEAN_TITLE_PREFIX = r"(?iU)^\s*(men's|women's|kids?|kid's)\s+"


# The Unicode White_Space characters (what `(?U)\s` matches), for trimming ends.
WHITE_SPACE_CHARS = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680"
                     + "".join(chr(c) for c in range(0x2000, 0x200b))
                     + "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space at both ends (Spark's trim removes only spaces)."""
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def is_blank(c: Column) -> Column:
    """True for null or text made only of white space."""
    return c.isNull() | (strip_ws(c) == "")


def collapse_ws(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, WHITE_SPACE_RUN, " "))


def clean_title(c: Column) -> Column:
    """Remove one leading gender word, collapse white space runs and trim."""
    return collapse_ws(F.regexp_replace(c, CLEAN_TITLE_PREFIX, ""))


def strip_tile_prefix(c: Column) -> Column:
    return strip_ws(F.regexp_replace(c, TILE_TITLE_PREFIX, ""))


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    `initcap` only starts words after spaces, so "8x" would stay "8x"; splitting
    into letter and non-letter runs gives "8X" as ordinary title casing does.
    """
    runs = F.regexp_extract_all(c, F.lit(r"\p{L}+|\P{L}+"), 0)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(r.substr(F.lit(1), F.lit(1))), F.lower(r.substr(F.lit(2), F.length(r)))),
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def title_from_url(url: Column) -> Column:
    """Readable title from a product URL's slug ("/p/ridge-2/007.html" -> "Ridge 2")."""
    no_scheme = F.regexp_replace(url, r"(?s)^.*?://", "")
    no_host = F.regexp_replace(no_scheme, r"(?s)^[^/]*/", "")
    path = F.regexp_replace(no_host, r"(?s)\?.*$", "")
    parts = F.filter(F.split(path, "/"), lambda p: p != "")
    n = F.size(parts)
    slug = (
        F.when((n >= 2) & F.element_at(parts, -1).endswith(".html"), F.element_at(parts, -2))
        .when(n >= 1, F.element_at(parts, -1))
        .otherwise(F.lit(""))
    )
    return title_case(collapse_ws(F.regexp_replace(slug, "-", " ")))
