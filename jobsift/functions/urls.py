"""URL expressions: redirect unwrapping, apply-URL classes, search requests."""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift import rules

# A '%' that does not start a two-digit hex escape is kept as text.
_STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"


def percent_decode(col: Column, plus_is_space: bool) -> Column:
    """Decode %XX escapes, leaving stray '%' as it is; '+' optionally a space."""
    safe = F.regexp_replace(col, _STRAY_PERCENT, "%25")
    if not plus_is_space:
        safe = F.replace(safe, F.lit("+"), F.lit("%2B"))
    return F.try_url_decode(safe)


def redirect_target(link: Column) -> Column:
    """The decoded ``url`` parameter of a board redirect link, else the link.

    The first non-empty ``url`` query parameter is form-decoded and then
    percent-decoded once more ('+' kept in the second pass).
    """
    query = F.regexp_extract(link, r"\?([^#]*)", 1)
    params = F.split(query, "&")
    url_values = F.filter(
        F.transform(params, lambda p: F.when(p.startswith("url="), F.substring(p, 5, 1 << 30))),
        lambda v: v.isNotNull() & (v != F.lit("")))
    raw = F.get(url_values, 0)
    once = percent_decode(raw, plus_is_space=True)
    twice = percent_decode(once, plus_is_space=False)
    decoded = F.when(raw.isNotNull(), twice)
    return F.when(link.contains(rules.REDIRECT_MARKER), F.coalesce(decoded, link)).otherwise(link)


def authority(url: Column) -> Column:
    """Lower-cased text after '//' up to '/', '?' or '#'; '' without '//'."""
    return F.lower(F.regexp_extract(url, r"//([^/?#]*)", 1))


def url_type(apply_url: Column, easy_apply: Column) -> Column:
    """One of the five apply-URL classes, first matching rule wins."""
    host = authority(apply_url)
    is_ats = functools.reduce(lambda a, b: a | b, [host.contains(d) for d in rules.ATS_DOMAINS])
    return (F.when(F.coalesce(easy_apply, F.lit(False)), F.lit(rules.URL_TYPE_EASY))
            .when(apply_url.isNull() | (apply_url == F.lit("")), F.lit(rules.URL_TYPE_UNKNOWN))
            .when(is_ats, F.lit(rules.URL_TYPE_ATS))
            .when(host.contains(rules.BOARD_DOMAIN), F.lit(rules.URL_TYPE_LOGIN))
            .otherwise(F.lit(rules.URL_TYPE_COMPANY)))


def timespan_code(label: Column) -> Column:
    """Map a recency label to its request code, ignoring case; others pass."""
    mapping = F.create_map(*[F.lit(x) for kv in rules.TIMESPAN_CODES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, F.lower(label)), label)


def request_keyword(keyword: Column) -> Column:
    """Spaces as %20, nothing else encoded; under four characters wrapped in %22."""
    enc = F.replace(keyword, F.lit(" "), F.lit("%20"))
    return F.when(F.char_length(keyword) < 4, F.concat(F.lit("%22"), enc, F.lit("%22"))).otherwise(enc)


def request_location(location: Column) -> Column:
    """All-digit six-digit codes gain ', India', five-digit ', United States'."""
    digits = location.rlike(r"^[0-9]+$")
    n = F.char_length(location)
    return (F.when(digits & (n == 6), F.concat(location, F.lit(", India")))
            .when(digits & (n == 5), F.concat(location, F.lit(", United States")))
            .otherwise(location))


def search_url(keyword: Column, location: Column, tpr: Column, start: Column,
               levels: Column, distance: Column) -> Column:
    """Result-page request URL, parameters in the board's order."""
    levels_part = F.when(F.coalesce(F.size(levels), F.lit(-1)) > 0,
                         F.concat(F.lit("&f_E="), F.array_join(levels.cast("array<string>"), ",")))
    dist = distance.cast("string")
    dist_part = F.when(F.coalesce(distance, F.lit(0)) != 0,
                       F.concat(F.lit("&f_D="), dist, F.lit("&distance="), dist))
    return F.concat(
        F.lit(rules.SEARCH_URL_PREFIX), request_keyword(keyword),
        F.lit("&location="), request_location(location),
        F.lit("&f_TPR="), tpr,
        F.lit("&start="), start.cast("string"),
        F.coalesce(levels_part, F.lit("")),
        F.coalesce(dist_part, F.lit("")),
        F.lit(rules.SEARCH_URL_TAIL))
