"""Text expressions: address tokens, white-space trimming, HTML entity decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label for an address without a neighbourhood token ("other area").
OTHER_AREA = "기타지역"

# Last syllable of a city's name in an address.
CITY = "시"

# Unicode white space, including the no-break space.
_WS = r"[\s\u00A0\u2007\u202F\u3000\uFEFF]"
_WS_RUN = f"(?U){_WS}+"


def trim_ws(col: Column) -> Column:
    """Strip surrounding white space of any kind (spaces, tabs, newlines, no-break spaces)."""
    return F.regexp_replace(col, f"(?U)^{_WS}+|{_WS}+$", "")


def ws_tokens(col: Column) -> Column:
    """Tokens of a text split on runs of Unicode white space, ignoring leading/trailing space."""
    return F.split(trim_ws(col), _WS_RUN)


def clean_address_ws(col: Column, n: int = 5) -> Column:
    """First n white-space tokens joined by one space (register addresses)."""
    return F.when(col.isNotNull(), F.array_join(F.slice(ws_tokens(col), 1, n), " "))


def clean_address_sp(col: Column, n: int = 5) -> Column:
    """First n pieces split on each single ASCII space, empty pieces kept (store addresses)."""
    return F.when(col.isNotNull(), F.array_join(F.slice(F.split(col, " ", -1), 1, n), " "))


def ws_token(col: Column, index: int, default: str = OTHER_AREA) -> Column:
    """The 0-based index-th white-space token, or the default when missing."""
    toks = ws_tokens(col)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_element_at(toks, F.lit(index + 1)), F.lit(default))
    )


def city_district(address: Column) -> tuple[Column, Column]:
    """District (the first token ending in the word for city, and the next one) and neighbourhood (the token after).

    Both are null if the address lacks one of these tokens.
    """
    tokens = ws_tokens(address)
    city = F.array_position(F.transform(tokens, lambda t: t.endswith(CITY)), True).cast("int")
    whole = (city > 0) & (F.size(tokens) >= city + 2)
    at = lambda k: F.try_element_at(tokens, city + k)
    return F.when(whole, F.concat_ws(" ", F.get(tokens, city - 1), at(1))), F.when(whole, at(2))


def html_unescape_all(col: Column) -> Column:
    """Decode every HTML4 entity (named and numeric) JVM-side with commons-text."""
    return F.when(col.isNotNull(), F.reflect(F.lit("org.apache.commons.text.StringEscapeUtils"),
                                             F.lit("unescapeHtml4"), col))
