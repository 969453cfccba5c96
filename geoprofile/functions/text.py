"""Column expressions that turn page display text into typed values.

Everything here is a built-in Spark expression (regex, ``try_cast``,
higher-order array functions), so it runs inside whole-stage codegen on the
JVM.  A format that does not match gives NULL; callers decide whether that
is an error.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it, no-break space included.
_WS = r"(?U)[\s\p{Z}\x1c-\x1f\x85]"
_NUM = r"[0-9]+(?:\.[0-9]+)?|\.[0-9]+"
_INT = r"[0-9][0-9,]*"
_DEC = r"[0-9][0-9,]*(?:\.[0-9]+)?"


# Every character Python's str.strip() removes by default (Unicode white
# space, no-break space included), derived from the rule rather than listed.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def ustrip(c: Column) -> Column:
    """Strip all Unicode white space at both ends, as ``str.strip()`` does.

    ``trim`` alone keeps tabs and no-break spaces; ``btrim`` with the full
    set does not need a regular expression."""
    return F.btrim(c, F.lit(WHITESPACE))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it.

    Spark computes what the function of an array function refers to anew for every
    element; a bound value is only looked up."""
    return F.get(F.transform(F.array(value), body), 0)


def _without(c: Column, chars: str) -> Column:
    for ch in chars:
        c = F.replace(c, F.lit(ch), F.lit(""))
    return c


def _underscored(c: Column) -> Column:
    return F.replace(c, F.lit(" "), F.lit("_"))


def _extract(c: Column, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract(c, pattern, group)


def _to_long(s: Column) -> Column:
    return _without(s, ",").try_cast("bigint")


def _to_double(s: Column) -> Column:
    return _without(s, ",").try_cast("double")


def parse_count(c: Column) -> Column:
    """``12,345`` -> 12345."""
    return F.when(ustrip(c).rlike(rf"^{_INT}$"), _to_long(ustrip(c)))


def parse_count_note(c: Column) -> Column:
    """``310 (200 married)`` or ``310`` -> 310."""
    return _to_long(_extract(ustrip(c), rf"^({_INT}){_WS}*(?:\(.*)?$"))


def parse_number(c: Column) -> Column:
    """``96.4`` -> 96.4."""
    return _extract(ustrip(c), rf"^(-?(?:{_NUM}))$").try_cast("double")


def parse_percent(c: Column) -> Column:
    """``7.5%`` or ``: 7.5%`` -> 7.5."""
    return _extract(ustrip(c), rf"^(?::{_WS}*)?(-?(?:{_NUM})){_WS}*%$").try_cast("double")


def parse_money(c: Column) -> Column:
    """``$61,200`` with or without a space before ``$`` -> 61200."""
    return _to_long(_extract(ustrip(c), rf"^\$?{_WS}*({_INT})$"))


def parse_unit(c: Column) -> Column:
    """Number before ``sq``, ``people``, ``years`` or ``minutes``."""
    return _to_double(
        _extract(ustrip(c), rf"^({_DEC}){_WS}*(?:sq|people|years|minutes).*$"))


def parse_paren_percent(c: Column) -> Column:
    """``(49.6%)`` -> 49.6."""
    return _extract(ustrip(c), rf"^\({_WS}*({_NUM}){_WS}*%{_WS}*\)$").try_cast("double")


def parse_past_money(c: Column) -> Column:
    """``($40,100 in 1999)`` -> 40100."""
    return _to_long(_extract(ustrip(c), rf"^\(\${_WS}*({_INT}){_WS}+in{_WS}+[0-9]{{4}}\)$"))


SINGLE_FORMATS = {
    "count": parse_count,
    "count-note": parse_count_note,
    "number": parse_number,
    "percent": parse_percent,
    "money": parse_money,
    "unit": parse_unit,
    "paren-percent": parse_paren_percent,
    "past-money": parse_past_money,
}

LONG_FORMATS = {"count", "count-note", "money", "past-money"}


def parse(fmt: str, c: Column) -> Column:
    return SINGLE_FORMATS[fmt](c)


# --- compound formats: each part parses on its own -----------------------

def _part(c: Column, pattern: str) -> Column:
    """Text captured by ``pattern`` (NULL when it does not match)."""
    s = ustrip(c)
    return F.when(s.rlike(pattern), F.regexp_extract(s, pattern, 1))


def compound_parts(fmt: str, c: Column) -> dict[str, Column]:
    """Typed parts of a compound display text, as doubles."""
    s = ustrip(c)
    if fmt == "percent-money":  # 0.7% ($1,450)
        return {
            "percent": parse_percent(_part(s, r"^([^(]*)")),
            "money": parse_money(_part(s, r"\(([^)]*)\)")).cast("double"),
        }
    if fmt == "money-percent":  # $1,450 (0.7%)
        return {
            "money": parse_money(_part(s, r"^([^(]*)")).cast("double"),
            "percent": parse_percent(_part(s, r"\(([^)]*)\)")),
        }
    if fmt == "count-was":  # 9,100 (it was 7,000 in 2000)
        return {
            "count": parse_count(_part(s, r"^([^(]*)")).cast("double"),
            "was": parse_count(_part(s, r"was(.*?)\bin\b")).cast("double"),
        }
    if fmt == "population":  # 52,000 (80% urban, 20% rural); it was 41,000 in 2000
        return {
            "total": parse_count(_part(s, r"^([^(]*)")).cast("double"),
            "urban": parse_count(_part(s, r"\(([^%]*)%[^,]*urban")).cast("double"),
            "rural": parse_count(_part(s, r"urban,([^%]*)%[^)]*rural")).cast("double"),
            "total_2000": parse_count(_part(s, r"was(.*?)\bin\b")).cast("double"),
        }
    raise ValueError(fmt)


def signed_money(c: Column) -> tuple[Column, Column]:
    """``-$2,300`` -> (2300, '-'); ``$2,300`` -> (2300, ''); ``n/a`` -> (NULL, '')."""
    s = ustrip(c)
    sign = (F.when(s.contains("$"), ustrip(F.substring_index(s, "$", 1)))
            .when(s.isNotNull(), F.regexp_extract(s, "^-?", 0)))
    magnitude = parse_money(F.when(s.contains("$"), F.substring_index(s, "$", -1)))
    return magnitude, sign


# --- category keys --------------------------------------------------------

def category_key(c: Column, style: str) -> Column:
    """Turn a page label into a category key in one of the key styles."""
    if style == "plain":
        return _underscored(F.lower(ustrip(c)))
    if style == "no-comma":
        return _without(_underscored(F.lower(ustrip(c))), ",")
    if style == "no-colon":
        return _without(_underscored(F.lower(ustrip(c))), ",:")
    if style == "price":
        return _without(_underscored(F.lower(c)), ",.:")
    raise ValueError(style)


def race_key(c: Column) -> Column:
    """Text before the last `` population``, lower-cased, spaces to ``_``."""
    cut = F.when(c.contains(" population"),
                 F.regexp_extract(c, r"(?s)^(.*) population", 1)).otherwise(c)
    return _underscored(F.lower(cut))


def key_for(style: str, c: Column) -> Column:
    return race_key(c) if style == "race" else category_key(c, style)


def place_key(c: Column) -> Column:
    """Category key of a notable-places title: ``Parks in zip code X:`` -> ``parks``."""
    s = F.lower(ustrip(F.regexp_replace(c, ":", "")))
    s = F.when(F.instr(s, "(") > 0,
               F.regexp_replace(F.regexp_extract(s, r"^(.*)\(", 1), r".$", "")).otherwise(s)
    s = F.when(s.contains("in zip code"),
               F.regexp_replace(F.regexp_extract(s, r"^(.*)in zip code", 1), r".$", "")).otherwise(s)
    return F.regexp_replace(s, " ", "_")


# --- URLs -----------------------------------------------------------------

def url_segment(url: Column) -> Column:
    """Last path segment of a URL without query, fragment or final ``.html``;
    empty for a URL that only names a host."""
    path = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*|[?#].*$", "")
    seg = F.substring_index(path, "/", -1)
    return F.regexp_replace(seg, r"\.html$", "")


def normalized_url(url: Column) -> Column:
    """URL without query or fragment and with ``https://`` read as ``http://``."""
    return F.regexp_replace(F.regexp_replace(url, r"[?#].*$", ""), r"^https://", "http://")


def non_empty(c: Column) -> Column:
    return c.isNotNull() & (F.octet_length(c) > 0)  # length() would count a page's characters
