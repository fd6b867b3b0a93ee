"""First and last non-NULL values by an ordering, as aggregate expressions.

``min_by(x, ord)`` would return a leading NULL, so the ordering is guarded: rows
where ``x`` is NULL get a NULL ordering key, which ``min_by`` and ``max_by``
skip. The aggregate keeps constant state per group and plans as a partial plus
final aggregate, so a hot group is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _order(order: Sequence[Column | str]) -> Column:
    cols = [_c(o) for o in order]
    return cols[0] if len(cols) == 1 else F.struct(*cols)


def first_non_null(x: Column | str, order: Sequence[Column | str]) -> Column:
    """The value of ``x`` on the first row (by ``order``) where it is not NULL."""
    v = _c(x)
    return F.min_by(v, F.when(v.isNotNull(), _order(order)))


def last_non_null(x: Column | str, order: Sequence[Column | str]) -> Column:
    """The value of ``x`` on the last row (by ``order``) where it is not NULL."""
    v = _c(x)
    return F.max_by(v, F.when(v.isNotNull(), _order(order)))
