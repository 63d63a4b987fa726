"""Category parsing rules for the packed ``List(a, b, ...)`` text.

Two rules coexist on purpose, because the two kinds of analysis that read the
category text have always split it differently:

* ``category_list``  drops the five-character ``List(`` prefix and the closing
  character, then splits on the exact text ``", "`` and keeps each piece as is
  (used by the top-businesses listing).
* ``category_items`` drops the same wrapper, splits on ``","`` and strips white
  space from each piece (used by every per-category statistic). A name holding a
  comma therefore becomes several categories, and ``List()`` yields ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from amity.functions.text import ColumnLike, _col, split_literal, strip_ws


def unwrap(raw: ColumnLike) -> Column:
    """Text between the first five characters and the last one ('' when too short)."""
    r = _col(raw)
    return r.substr(F.lit(6), F.greatest(F.length(r) - 6, F.lit(0)))


def category_list(raw: ColumnLike) -> Column:
    """Array of raw pieces split on ``', '`` (no trimming); null stays null."""
    return split_literal(unwrap(raw), ", ")


def category_items(raw: ColumnLike) -> Column:
    """Array of pieces split on ``','`` with white space stripped; null stays null."""
    return F.transform(split_literal(unwrap(raw), ","), strip_ws)
