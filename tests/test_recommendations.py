"""Recommendations of items."""

from __future__ import annotations

from collections import Counter

from tideline.plans import purchases
from tideline.schemas import LOG_SCHEMAS


def test_only_the_best_candidates_move_between_tasks(spark):
    """Users who know many categories meet far more items than they get."""
    from datetime import datetime, timezone
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    acts = [(u * 40 + c, at, u, c * 100 + (u + c) % 12, c, "buy" if c == u else "pv", 5) for u in range(30) for c in range(40)]
    log = spark.createDataFrame(acts, LOG_SCHEMAS["behavior_log"])
    found = purchases.recommend_items(log)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Where candidates are made, they are ranked without another exchange.
    made = plan.index("BroadcastHashJoin [category")
    assert "Exchange hashpartitioning" not in plan[plan.rindex("Window [row_number", 0, made):made]
    rows = found.collect()
    assert Counter(r["user_id"] for r in rows) == dict.fromkeys(range(30), 10)
    bought = {(u, u * 100 + 2 * u % 12) for u in range(30)}
    assert not bought & {(r["user_id"], r["item_id"]) for r in rows}
