"""Distinct-count sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size of the distinct-count sketches: 2^14 slots, about 0.8% relative
# standard error once a group is large, a few KB per group; small groups are
# kept as exact lists of hashed values inside the sketch.
SKETCH_LG_K = 14


def approx_distinct(col: str) -> Column:
    """Mergeable distinct-count estimate (DataSketches HLL): near exact for
    small groups, bounded relative error for large ones. The sketches are
    partial aggregates, so each task keeps one small sketch per group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K))
