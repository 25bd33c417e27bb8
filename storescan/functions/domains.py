"""Expressions for parsing URLs, normalizing store domains and deriving store ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sha2,
    when,
)

from storescan.functions.text import WHITESPACE_PATTERN, strip
from storescan.signatures import DEFAULT_PLATFORM, Platform

SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*+://"
# Captures the host between the optional scheme and the port, path, query or fragment, trimmed.
_HOST_PATTERN = rf"^{WHITESPACE_PATTERN}*+(?:{SCHEME_PATTERN})?+{WHITESPACE_PATTERN}*+([^/?#:]*[^/?#:{WHITESPACE_PATTERN}])"
_NORMALIZED_HOST_PATTERN = r"(?s)^(?:www\.)?+(.*[^.])"
MIN_DOMAIN_LENGTH = 4
# SQL for the normalized key shared by all variants of a `domain` that can match each other.
CANONICAL_DOMAIN_SQL = "regexp_replace(lower(domain), '^(?:www[.])++', '')"


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host from a URL, removing trailing dots and one leading 'www.'.

    Crawled URLs are often malformed, so this is more lenient than `parse_url`: the scheme is
    optional, and underscores, non-ASCII letters and 'user@' are preserved. Returns an empty string
    if there is no host.
    """
    host = lower(regexp_extract(url, _HOST_PATTERN, 1))
    return regexp_extract(host, _NORMALIZED_HOST_PATTERN, 1)


def is_store_domain(host: Column, platform: Platform = DEFAULT_PLATFORM) -> Column:
    """Check that a host contains a dot, meets the minimum length and is not platform-hosted."""
    return (
        host.contains(".")
        & (length(host) >= MIN_DOMAIN_LENGTH)
        & ~host.endswith(platform.hosted_suffix)
    )


def url_domain(url: Column | str, platform: Platform = DEFAULT_PLATFORM) -> Column:
    """Extract the store domain from a URL, or return null if it has none."""
    # Filter a one-element array so the host is evaluated once, not per use in the predicate.
    valid_hosts = F.filter(
        array(url_host(url)), lambda host: is_store_domain(host, platform)
    )
    return get(valid_hosts, 0)


def url_path(url: Column | str) -> Column:
    """Extract the possibly empty path from a URL, excluding the query and fragment."""
    return regexp_extract(strip(url), rf"^(?:{SCHEME_PATTERN})?+[^/?#]*+([^?#]*)", 1)


def absolute_url(link: Column, domain: Column, page_path: Column) -> Column:
    """Resolve a link to an absolute URL using the domain and path of its page."""
    base_path = regexp_extract(page_path, "(?s)^(.*)/", 1)
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*+:"), link)
        .when(link.startswith("//"), concat(lit("https:"), link))
        .when(link.startswith("/"), concat(lit("https://"), domain, link))
        .otherwise(concat(lit("https://"), domain, base_path, lit("/"), link))
    )


def canonical_domain(domain: Column | str) -> Column:
    """Normalize a domain for comparison by lowercasing it and removing one leading 'www.'."""
    return regexp_replace(lower(domain), r"^www\.", "")


def store_id_of(domain: Column | str) -> Column:
    """Return the registry id for a domain: its SHA-256 hash in lowercase hex."""
    return sha2(domain, 256)
