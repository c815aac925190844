"""Small lookup tables with a checked size.

A lookup built by aggregating a large table (per-type medians, per-therapist
names, a month-by-year grid) is tiny, but Catalyst cannot know that before
running it: its size estimate is that of the scanned input. The helpers here
check the size by running the lookup once, then pick the cheapest correct way to apply it:

* up to ``MAX_LITERAL_ROWS`` rows: a literal map expression, so applying the
  lookup is a projection inside whole-stage code generation, with no join;
* up to ``MAX_BROADCAST_ROWS`` rows: a broadcast hash join;
* beyond: an ordinary shuffle join, chosen by Spark.

Nothing is left cached: a long-running session that kept every lookup
persisted would make planning of each later query slower.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup of this many rows of a few short columns stays well below a
# megabyte per executor.
MAX_BROADCAST_ROWS = 10_000
# Up to this many keys a literal map is cheaper than a join.
MAX_LITERAL_ROWS = 256


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows;
    otherwise ``df`` as it is, for a shuffle join."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def map_lookup(
    lookup: DataFrame, key: str, value: str, max_rows: int = MAX_LITERAL_ROWS
) -> Callable[[Column], Column] | None:
    """A function from a key column to the looked-up ``value`` (NULL for an
    unknown or NULL key), built as a literal map from ``lookup``'s rows; or
    ``None`` when ``lookup`` has more than ``max_rows`` rows. Keys must be
    unique in ``lookup``."""
    rows = lookup.select(key, value).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    ktype = lookup.schema[key].dataType
    vtype = lookup.schema[value].dataType
    pairs = [x for k, v in rows if k is not None for x in (F.lit(k).cast(ktype), F.lit(v).cast(vtype))]
    if not pairs:
        return lambda col: F.lit(None).cast(vtype)
    table = F.create_map(*pairs)
    return lambda col: F.try_element_at(table, col)
