"""URL parts taken as written (no decoding), by regular expression.

Hosts keep their case; query parameters are matched by exact,
case-sensitive name and their values are returned without percent-decoding.
The fragment (after '#') is not part of the query.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)"
QUERY_PATTERN = r"^[^?#]*\?([^#]*)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url) -> Column:
    u = _col(url)
    return F.when(u.rlike(HOST_PATTERN), F.regexp_extract(u, HOST_PATTERN, 1))


def url_query(url) -> Column:
    u = _col(url)
    return F.when(u.rlike(QUERY_PATTERN), F.regexp_extract(u, QUERY_PATTERN, 1))


def param_pattern(name: str) -> str:
    return r"(?:^|&)" + re.escape(name) + r"=([^&]*)"


def query_param(url, name: str) -> Column:
    """Value of the first query parameter with this exact name, or null."""
    q = url_query(url)
    pat = param_pattern(name)
    return F.when(q.rlike(pat), F.regexp_extract(q, pat, 1))
