"""Row fingerprints for change detection.

A fingerprint is the lower-case hex MD5 of the compact UTF-8 JSON array of
the given columns rendered as strings, in the given order, with NULL written
as ``null``. An empty string therefore differs from NULL, and the key ``7``
hashes like ``"7"`` once both are text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*cols: Column | str) -> Column:
    """MD5 of ``to_json(array(col1, col2, ...))`` over string-cast columns."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.md5(F.to_json(F.array(*parts)))
