"""Column functions for parsing and canonicalising URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.llm.spans import let

# Query parameters that identify the traffic source rather than the resource.
TRACKING_PARAMETERS = "(?i)^(?:utm_[a-z]+|gclid|fbclid|msclkid|mc_[ce]id)(?:=|$)"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ABSOLUTE_URL = (
    r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#\s]+)([^?#\s]*)\??([^#\s]*)"
)


def url_host(url: Column) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL has no host part."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Return the canonical form of ``url``, or null if it is not absolute.

    Lowercases the scheme and host. Removes user info, the default port, the host's trailing dot,
    dot segments, the fragment and tracking parameters. Normalises percent-encoding and sorts the
    query parameters.
    """
    scheme, host, path, query = (
        F.regexp_extract(url, _ABSOLUTE_URL, group) for group in (1, 2, 3, 4)
    )
    origin = F.lower(F.concat(F.nullif(scheme, F.lit("")), F.lit("://"), host))
    origin = F.regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    parameters = F.filter(
        F.split(_normalize_percent_encoding(query), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS),
    )
    path_and_query = F.concat_ws(
        "?",
        _remove_dot_segments(_normalize_percent_encoding(path)),
        F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit("")),
    )
    return F.concat(F.regexp_replace(origin, r"\.(:[0-9]+)?$", "$1"), path_and_query)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column, index: Column) -> Column:
        hex_code = F.substring(part, 1, 2)
        suffix = F.substr(part, F.lit(3))
        character = F.char(F.conv(hex_code, 16, 10).cast("int"))
        return (
            F.when(index == 0, part)
            .when(~hex_code.rlike("[0-9A-Fa-f]{2}"), F.concat(F.lit("%"), part))
            .when(character.rlike("[A-Za-z0-9._~-]"), F.concat(character, suffix))
            .otherwise(F.concat(F.lit("%"), F.upper(hex_code), suffix))
        )

    return F.array_join(F.transform(F.split(text, "%"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    def resolve(raw_path: Column) -> Column:
        segments = F.split(F.regexp_replace(raw_path, r"/\.\.?$", "$0/"), "/")
        resolved = F.array_join(
            F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
        )
        return (
            F.when(raw_path == "", "/")
            .when(raw_path.contains("/."), resolved)
            .otherwise(raw_path)
        )

    return let(path, resolve)
