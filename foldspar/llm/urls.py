"""Hosts and sort keys of URLs, as built-in expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    concat_ws,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
)

from foldspar.functions.columns import ColumnLike, column, fill_null

# Groups: host, port, path and query. Scheme, credentials and fragment are passed over. Every text matches.
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#]*@)?([^/?#]*?)(:\d*)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"
_HOST, _PORT, _PATH, _QUERY = 1, 2, 3, 4


def encode_url_whitespace(url: ColumnLike) -> Column:
    """The URL with blanks and line breaks percent-encoded, fit for a header or an index line. Null is empty."""
    encoded = make_valid_utf8(fill_null(column(url).cast("string"), ""))
    for character in " \t\r\n":
        encoded = replace(encoded, lit(character), lit(f"%{ord(character):02X}"))
    return encoded


def _extract_url_part(url: ColumnLike, group: int) -> Column:
    return regexp_extract(lower(encode_url_whitespace(url)), _URL_PATTERN, group)


def extract_host(url: ColumnLike) -> Column:
    """The lower-case host without ``www.`` or a final dot; null if there is none."""
    return nullif(
        regexp_replace(_extract_url_part(url, _HOST), r"^www\d*\.|\.$", ""), lit("")
    )


def reversed_host(url: ColumnLike) -> Column:
    """``com,example,blog`` for ``blog.example.com``."""
    return concat_ws(",", reverse(split(extract_host(url), r"\.")))


def surt_key(url: ColumnLike) -> Column:
    """A key under which a domain's hosts and a host's pages sort together: ``com,example)/a?x=1&y=2``.

    Case, scheme, credentials, default ports, the order of query parameters and the fragment make no difference.
    """
    query = array_join(
        sort_array(array_remove(split(_extract_url_part(url, _QUERY), "&"), "")), "&"
    )
    return concat(
        reversed_host(url),
        regexp_replace(_extract_url_part(url, _PORT), "^:(80|443)?$", ""),
        lit(")"),
        regexp_replace(_extract_url_part(url, _PATH), r"^\z", "/"),
        regexp_replace(query, "(?s)^(?=.)", "?"),
    )
