"""URL and path expressions. Crawled URLs are often malformed, so these use string operations, not a URL parser."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    url_encode,
    when,
)

_MAX_NAME_CHARS = 200
_SEPARATOR = "~/~"


def host_of(url: Column | str) -> Column:
    """Extract the lowercased host between the first '://' and the next '/', '?', '#' or ':'. Return null if empty."""
    return nullif(lower(regexp_extract(url, "://([^/?#:]*)", 1)), lit(""))


def in_domain(host: Column | str, domain: str) -> Column:
    """Return whether a host is the domain or a subdomain of it (never null). '*.com.au' is equivalent to 'com.au'."""
    suffix = "." + domain.removeprefix("*.").lower()
    return coalesce(concat(lit("."), host).endswith(suffix), lit(False))


def host_label(host: Column | str) -> Column:
    """The part of a host that may spell its owner's name: 'www.acme-tools.com.au' gives 'acmetools'."""
    return replace(regexp_extract(host, r"^(?:www\.)?([^.]*)", 1), lit("-"))


def resolve_redirect_location(url: Column, location: Column) -> Column:
    """Return the redirect target, resolving a location that starts with '/' against the origin of `url`."""
    origin = regexp_extract(url, "^(?:[^/?#]*://)?[^/?#]*", 0)
    return when(location.startswith("/"), concat(origin, location)).otherwise(location)


def join_url(base: str, path: Column | str) -> Column:
    """Append a relative path to a base URL or folder."""
    return concat(lit(base.rstrip("/") + "/"), path)


def last_segment(path: Column | str) -> Column:
    """Return the basename: the text after the last '/'."""
    return substring_index(path, "/", -1)


def flat_name(path: Column | str) -> Column:
    """Percent-encode a full path into a collision-free file name that Spark won't treat as hidden.

    Names that are too long for the file system are split into nested folders.
    """
    name = url_encode(path)
    for pattern, escape in (
        (r"\+", "%20"),
        (r"\*", "%2A"),
        (r"^\.", "%2E"),
        ("^_", "%5F"),
    ):
        name = regexp_replace(name, pattern, escape)
    return regexp_replace(name, f".{{{_MAX_NAME_CHARS}}}(?=.)", f"$0{_SEPARATOR}")


def unflattened(name: Column | str) -> Column:
    """Decode a name produced by `flat_name` back to the original path."""
    return url_decode(replace(name, lit(_SEPARATOR)))
