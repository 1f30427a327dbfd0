"""URL canonicalization: map equivalent URLs to a single normalized form."""

import re
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

_DEFAULT_PORTS = {"http": 80, "https": 443}
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = re.compile(r"(utm_\w+|fbclid|gclid)(=|$)")
_PERCENT_ESCAPE_PATTERN = re.compile(r"%([0-9A-Fa-f]{2})")
_RESERVED_CHARS = "%:/?[]@!$&'()*+,;="


def canonical_url(url: Column) -> Column:
    """Normalize a URL per RFC 3986, section 6. Return null unless the input is an absolute URL.

    Lowercases the scheme and host, normalizes percent-encoding and resolves dot segments. Removes
    user info, default ports, fragments and tracking parameters, and sorts the remaining query
    parameters by name.
    """

    def canonical_urls(urls: pa.Array) -> pa.Array:
        return pa.array(
            [url and _canonicalize_url(url) or None for url in urls.tolist()],
            pa.string(),
        )

    return arrow_udf(canonical_urls, "string")(make_valid_utf8(url))


def _canonicalize_url(url: str) -> str | None:
    try:
        parts = urlsplit(url.strip().strip("<>"))
        host, port = parts.hostname, parts.port
    except ValueError:
        return None
    if not parts.scheme or not host:
        return None
    host = f"[{host}]" if ":" in host else host.rstrip(".")
    if port not in (None, _DEFAULT_PORTS.get(parts.scheme)):
        host = f"{host}:{port}"
    params = [
        param for param in _normalize_percent_encoding(parts.query).split("&") if param
    ]
    params = [param for param in params if not _TRACKING_PARAM_PATTERN.match(param)]
    query = "&".join(sorted(params, key=lambda param: param.partition("=")[0]))
    return f"{parts.scheme}://{host}{_remove_dot_segments(_normalize_percent_encoding(parts.path))}{query and '?'}{query}"


def _normalize_percent_encoding(text: str) -> str:
    return _PERCENT_ESCAPE_PATTERN.sub(
        lambda match: quote(bytes.fromhex(match[1]), ""), quote(text, _RESERVED_CHARS)
    )


def _remove_dot_segments(path: str) -> str:
    segments = []
    for segment in path.split("/")[1:]:
        if segment == "..":
            del segments[-1:]
        elif segment != ".":
            segments.append(segment)
    if path.endswith(("/.", "/..")):
        segments.append("")
    return "/" + "/".join(segments)
