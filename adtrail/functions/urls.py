"""URL cleaning: campaign tags, percent decoding and page paths.

Everything here is a Column expression that stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end the campaign value in the daily reports and in the
# monthly report respectively.
DAILY_TAG_STOPS = "&#$"
MONTHLY_TAG_STOPS = "&"

# Path part of a URL: optional scheme, a host, one slash, then everything up
# to a query or fragment.
PAGE_PATH_PATTERN = r"(?:\w+://)?[^/]+/([^?#]*)"

# A percent sign that does not start a %XX escape; it is kept literally.
_STRAY_PERCENT = r"%(?![0-9a-fA-F]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regex_capture(s: Column | str, pattern: str, group: int = 1) -> Column:
    """First capture group of the first match, or NULL when nothing matches.

    ``regexp_extract`` alone returns '' on a miss, which cannot be told apart
    from an empty capture (for page paths '' is the home page).
    """
    s = _col(s)
    return F.when(s.rlike(pattern), F.regexp_extract(s, pattern, group))


def _decode(s: Column) -> Column:
    return F.url_decode(F.regexp_replace(s, _STRAY_PERCENT, "%25"))


def url_decode(s: Column | str) -> Column:
    """Decode once: '+' to space, %XX to bytes read as UTF-8, stray '%' kept.

    Invalid UTF-8 becomes U+FFFD. NULL and '' give NULL.
    """
    s = _col(s)
    return F.when(s != F.lit(""), _decode(s))


def utm_pattern(name: str = "utm_campaign", stops: str = DAILY_TAG_STOPS) -> str:
    body = "".join("\\" + ch if ch in "\\]^-[" else ch for ch in stops)
    return f"{name}=([^{body}]+)"


def utm_value(params: Column | str, name: str, stops: str = DAILY_TAG_STOPS) -> Column:
    """Cleaned value of the UTM parameter ``name`` in a URL or url_parameters string.

    The value after the first ``<name>=`` (case-sensitive, not
    anchored) up to a stop character is lower-cased; 'nan' means no tag;
    anything else is URL-decoded. Lower-casing comes before decoding, so
    encoded capitals survive.
    """
    # The capture needs at least one character, so regexp_extract's '' can
    # only mean "no match": one regex evaluation per row.
    captured = F.regexp_extract(_col(params), utm_pattern(name, stops), 1)
    raw = F.lower(F.nullif(captured, F.lit("")))
    return F.when(raw != F.lit("nan"), _decode(raw))


def utm_campaign(params: Column | str, stops: str = DAILY_TAG_STOPS) -> Column:
    """Cleaned campaign tag of a url_parameters string."""
    return utm_value(params, "utm_campaign", stops)


def page_path(url: Column | str) -> Column:
    """Path of a page URL without host, leading slash, query or fragment."""
    return regex_capture(url, PAGE_PATH_PATTERN)
