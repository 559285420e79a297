"""Match keys for logins and status codes.

The dialer databases compare strings under a server collation that the
exports do not record. Exact matching is the default; the lenient key models a
case-insensitive collation that also ignores trailing spaces.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MatchKey = Callable[[Column], Column]


def exact_key(value: Column) -> Column:
    """Strings match only when they are byte-for-byte equal."""
    return value


def lenient_key(value: Column) -> Column:
    """Strings match when equal after dropping trailing spaces and folding case."""
    return F.lower(F.rtrim(value))
