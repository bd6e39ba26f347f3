"""Resolve relative links and normalize URLs into canonical request keys."""

from ringside.functions.sql import regexp_group, let, literal, matches
from ringside.functions.text import strip

# An HTTP(S) URL with a host. The query and fragment groups include their delimiters.
_HTTP_URL = (
    r"(?s)^((?i:https?)://)([^/?#]*@)?+([^/?#:][^/?#]*+)([^?#]*+)(\?[^#]*+)?(#.*)?\z"
)
_SCHEME, _USER, _HOST, _PATH, _QUERY, _FRAGMENT = range(1, 7)

_ANY_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*+:"
_ANY_ORIGIN = _ANY_SCHEME + r"//[^/?#]*+"

# Fast-path patterns: most URLs are already normalized and need only a single check.
_PLAIN_ORIGIN = r"^https?://[a-z0-9.-]++(?=/)"
_PLAIN_PATH = r"(?!//)(?:/(?!\.)[\w.%~-]*+)++"
_PLAIN_REST = _PLAIN_PATH + r"(?:\?[\w.%=&+-]++)?(?:#[\w-]++)?\z"
_PLAIN_KEY = _PLAIN_ORIGIN + _PLAIN_PATH + r"(?:\?[\w.%=+-]++)?\z"

# Characters that must be percent-encoded, and escapes of unreserved ones (letters, digits, -._~).
_UNSAFE = r"[ \P{ASCII}]"
_NEEDLESS_ESCAPE = r"(?i)^%(?:[46][1-9A-F]|[57][0-9A]|3[0-9]|2[DE]|5F|7E)"
_ENCODING_TOKEN = rf"%(?:[0-9A-Fa-f]{{2}})?|{_UNSAFE}++|[\p{{ASCII}}&&[^ %]]++"


def url_key(url: str) -> str:
    """Return the canonical key shared by equivalent URLs, or null if not an HTTP(S) URL.

    Drops the fragment, lowercases the scheme and host, replaces an empty path with ``/`` and sorts
    the query parameters. Ports, path case and percent escapes are preserved.
    """

    def extract(group: int) -> str:
        return regexp_group(strip(url), _HTTP_URL, group)

    params = f"sort_array(array_remove(split(substr({extract(_QUERY)}, 2), '&'), ''))"
    return f"""CASE
        WHEN {matches(url, _PLAIN_KEY)} THEN {url}
        WHEN {matches(strip(url), _HTTP_URL)} THEN concat_ws('',
            lower({extract(_SCHEME)}), {extract(_USER)}, lower({extract(_HOST)}),
            '/', substr({extract(_PATH)}, 2),
            nullif('?' || array_join({params}, '&'), '?'))
        END"""


def key_host(key: str) -> str:
    """Return the authority of a URL key (between ``://`` and the path), including the port."""
    return f"split_part({key}, '/', 3)"


def key_path(key: str) -> str:
    """Return the path of a URL key, excluding the query string."""
    return regexp_group(key, r"^https?://[^/]*+([^?]*)")


def key_query_params(key: str) -> str:
    """Split a URL key's query string on ``&`` into an array of non-empty parameters."""
    return f"array_remove(split({regexp_group(key, r'(?s)[?](.*)')}, '&'), '')"


def key_with_query_params(key: str, params: str) -> str:
    """Replace a URL key's query string with the given array of parameters, sorted."""
    query = f"nullif('?' || array_join(sort_array({params}), '&'), '?')"
    return f"substring_index({key}, '?', 1) || coalesce({query}, '')"


def percent_encoded(key: str) -> str:
    """Normalize the percent-encoding of a URL key's path and query per RFC 3986, section 6.2.2.

    Spaces and non-ASCII characters become UTF-8 escapes, escapes of letters, digits and ``-._~``
    are decoded, and all other escapes are uppercased. A ``%`` outside a valid escape is preserved.
    """
    origin = f"substring_index({key}, '/', 3)"
    path_and_query = regexp_group(key, r"(?s)^https?://[^/]*+(.*)")
    tokens = f"regexp_extract_all({path_and_query}, {literal(_ENCODING_TOKEN)}, 0)"
    normalized_token = f"""CASE
        WHEN {matches("_token", _NEEDLESS_ESCAPE)} THEN url_decode(_token)
        WHEN startswith(_token, '%') THEN upper(_token)
        WHEN {matches("_token", _UNSAFE)} THEN replace(url_encode(_token), '+', '%20')
        ELSE _token END"""
    encoded = (
        f"{origin} || array_join(transform({tokens}, _token -> {normalized_token}), '')"
    )
    normalized_key = let(
        "_encoded",
        encoded,
        key_with_query_params("_encoded", key_query_params("_encoded")),
    )
    return f"IF({matches(key, f'%|{_UNSAFE}')}, {normalized_key}, {key})"


def strip_fragment(url: str) -> str:
    """Remove the fragment and its ``#`` from a URL."""
    return f"substring_index({url}, '#', 1)"


def resolve_url(base: str, href: str) -> str:
    """Resolve ``href`` against ``base`` per RFC 3986, section 5.2. Return null if not HTTP(S).

    The scheme is lowercased and the delimiter of an empty query or fragment is dropped. Nothing is
    percent-encoded or decoded.
    """
    fallback = let(
        "_link",
        strip(href),
        let("_target", _merge(base, "_link"), _normalize_url("_target")),
    )
    return f"""CASE
        WHEN {matches(href, _PLAIN_ORIGIN + _PLAIN_REST)} THEN {href}
        WHEN {matches(href, "^" + _PLAIN_REST)} AND {matches(base, _PLAIN_ORIGIN)}
            THEN substring_index({base}, '/', 3) || {href}
        ELSE {fallback} END"""


def _merge(base: str, link: str) -> str:
    """Return a struct of the link merged with the base URL and whether it has its own path."""

    def extract_prefix(pattern: str) -> str:
        return f"regexp_substr({base}, {literal(pattern)})"

    url = f"""CASE
        WHEN {matches(link, _ANY_SCHEME)} THEN ''
        WHEN startswith({link}, '//') THEN {extract_prefix(_ANY_SCHEME)}
        WHEN startswith({link}, '/') THEN {extract_prefix(_ANY_ORIGIN)}
        WHEN startswith({link}, '?') THEN {extract_prefix(_ANY_ORIGIN + "[^?#]*")}
        WHEN startswith({link}, '#') OR {link} = '' THEN {extract_prefix(_ANY_ORIGIN + "[^#]*")}
        ELSE {extract_prefix(_ANY_ORIGIN + "(?:[^?#]*(?=/))?")} || '/'
        END || {link}"""
    return f"named_struct('url', {url}, 'own_path', {matches(link, '^[^?#]')})"


def _normalize_url(target: str) -> str:
    url = f"{target}.url"

    def extract(group: int) -> str:
        return regexp_group(url, _HTTP_URL, group)

    path = f"""IF({target}.own_path AND contains({extract(_PATH)}, '/.'),
        {_remove_dot_segments(extract(_PATH))}, {extract(_PATH)})"""
    return f"""IF({matches(url, _HTTP_URL)},
        concat_ws('', lower({extract(_SCHEME)}), {extract(_USER)}, {extract(_HOST)}, {path},
            nullif({extract(_QUERY)}, '?'), nullif({extract(_FRAGMENT)}, '#')),
        NULL)"""


def _remove_dot_segments(path: str) -> str:
    trailing_dots = literal(r"/\.\.?\z")
    last_segment = literal(r"/[^/]*+\z")
    segments = f"split(substr(regexp_replace({path}, {trailing_dots}, '$0/'), 2), '/')"
    return f"""aggregate({segments}, '', (_done, _segment) -> CASE _segment
        WHEN '.' THEN _done
        WHEN '..' THEN regexp_replace(_done, {last_segment}, '')
        ELSE _done || '/' || _segment END)"""
