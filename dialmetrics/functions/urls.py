"""Dialer host extraction and report links.

The host rule is deliberately loose, as in the sheets it was written for: the
longest run of Unicode letters, digits, ``_``, ``.`` and ``-`` right after the
first lower-case ``http://`` or ``https://`` anywhere in the text. A port,
path or ``@`` ends the host, so a user part is returned in its place.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scheme followed by the host characters, Java regular-expression syntax.
HOST_PATTERN = r"https?://([\p{L}\p{N}_.-]*)"


def url_host(url: Column) -> Column:
    """Host of a dialer link, or NULL when there is no scheme or the host is empty."""
    return F.nullif(F.regexp_extract(url, HOST_PATTERN, 1), F.lit(""))


def report_url(host: Column, path: str, first_arg: str = "", args: Sequence[str] = ()) -> Column:
    """``https://<host>/<path>?<first_arg>&<arg>...`` with nothing escaped; NULL for a NULL host."""
    tail = "/" + path + "?" + first_arg + "".join("&" + a for a in args)
    return F.concat(F.lit("https://"), host, F.lit(tail))
