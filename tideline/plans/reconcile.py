"""Order-to-receipt reconciliation and the merged activity timelines.

Payments in the order log carry a transaction id that the payment provider's
receipts repeat. Either side may arrive first and there is no time bound.

* ``order_receipt_match`` is the plain reconciliation: every id seen on both
  sides, once, with the order of its earliest order row. Both sides are
  reduced to one row per id before the semi-join, so repeated ids never
  multiply rows and a hot id never skews the join.
* ``order_receipt_match_once`` reproduces the stateful two-input matcher, in
  which a row pairs with a row of the other side that is still waiting and a
  newer row replaces a waiting row of its own side. Per id, in arrival order,
  a row pairs with its predecessor exactly when the sides differ and the
  predecessor has not paired itself; inside an unbroken run of side changes
  that is every second row. Ids with a handful of rows take one window each.
  An id with very many rows is cut into stretches: what a stretch does to the
  row that waits before it follows from a few numbers, which add up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.time import seconds_of_millis
from tideline.operators.keyed_process import busy_keys
from tideline.operators.running import rows_per_bucket_of, seq_buckets
from tideline.sources.tables import read_log

ORDER_SIDE, RECEIPT_SIDE = 0, 1


def usable_tx_id(col: str = "tx_id") -> Column:
    """Ids that can match: not null, not empty and not only spaces."""
    return F.col(col).isNotNull() & (F.rtrim(F.col(col)) != "")


def match_transactions(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Ids present on both sides with the order of their earliest order row."""
    per_order_id = (orders.filter(usable_tx_id())
                    .groupBy("tx_id").agg(F.min_by("order_id", "seq").alias("order_id")))
    receipt_ids = receipts.filter(usable_tx_id()).select("tx_id").distinct()
    return per_order_id.join(receipt_ids, "tx_id", "left_semi")


def order_receipt_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids seen in both logs, with their first order's id."""
    return match_transactions(read_log(spark, data_dir, "order_log"),
                              read_log(spark, data_dir, "receipt_log"))


def _sides(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Rows of both logs that can match, in common columns."""
    o = orders.filter(usable_tx_id()).select(
        "tx_id", "seq", F.lit(ORDER_SIDE).alias("side"), "order_id", "event_time",
        F.lit(None).cast("string").alias("pay_channel"))
    r = receipts.filter(usable_tx_id()).select(
        "tx_id", "seq", F.lit(RECEIPT_SIDE).alias("side"), F.lit(None).cast("long").alias("order_id"),
        "event_time", "pay_channel")
    return o.unionByName(r)


def _row() -> Column:
    return F.struct("seq", "side", "order_id", "event_time", "pay_channel")


def _paired(walked: DataFrame, run_start: Column) -> DataFrame:
    """Mark the rows that pair with ``prev``: every second one of a run."""
    return walked.withColumn("paired", F.col("_changed") & (F.pmod(F.col("idx") - run_start, F.lit(2)) == 1))


def _changed() -> Column:
    return F.col("prev").isNotNull() & (F.col("prev.side") != F.col("side"))


def _walk_stretches(sides: DataFrame, rows_per_task: int) -> DataFrame:
    """:func:`walk_pairs` for ids with very many rows, each in many tasks."""
    bucket, _ = seq_buckets(sides, "seq", rows_per_task)
    here = Window.partitionBy("tx_id", "_stretch").orderBy("seq", "side")
    rows = sides.withColumn("_stretch", bucket).select(
        "*", F.lag(_row()).over(here).alias("prev"), F.row_number().over(here).cast("long").alias("idx"))
    repeats = F.col("prev.side") == F.col("side")
    stretches = rows.groupBy("tx_id", "_stretch").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("side", F.struct("seq", "side")).alias("first_side"),
        F.max(_row()).alias("last"), F.max(F.when(repeats, F.col("idx"))).alias("run_start"))
    # One row for each stretch of an id from here on.
    order = Window.partitionBy("tx_id").orderBy("_stretch")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(
        "tx_id", "_stretch", "first_side", "run_start", F.lag("last").over(order).alias("_last"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))
    joins_run = F.col("_last").isNotNull() & (F.col("_last.side") != F.col("first_side"))
    start = F.col("_offset") + F.coalesce("run_start", F.when(~joins_run, F.lit(1)))
    carried = stretches.withColumn("_start", start).select(
        "tx_id", "_stretch", "_last", "_offset", F.max("_start").over(before).alias("_run_start"))
    walked = rows.join(carried, ["tx_id", "_stretch"]) \
        .withColumn("prev", F.coalesce("prev", "_last")).withColumn("idx", F.col("_offset") + F.col("idx")) \
        .withColumn("_changed", _changed())
    run_start = F.greatest("_run_start", F.max(F.when(~F.col("_changed"), F.col("idx"))).over(here))
    return _paired(walked, run_start).drop("_stretch", "_last", "_offset", "_run_start", "_changed")


def walk_pairs(orders: DataFrame, receipts: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Both logs merged per id in (seq, side) order with the walk's outcome.

    Columns: tx_id, seq, side, order_id, event_time, pay_channel, ``prev``
    (the id's previous row), ``idx`` (1-based position) and ``paired`` (the
    row pairs with ``prev``). Ids with more than ``rows_per_task`` rows (by
    default the bucket size of running aggregates) are shared by many tasks.
    """
    return walk_sides(_sides(orders, receipts), rows_per_task)


def walk_sides(sides: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """:func:`walk_pairs` for rows of :func:`_sides`."""
    most = rows_per_bucket_of(sides, rows_per_task)
    busy = busy_keys(sides, ["tx_id"], most)
    few = sides if busy is None else sides.join(busy, "tx_id", "left_anti")
    each = Window.partitionBy("tx_id").orderBy("seq", "side")
    walked = few.select("*", F.lag(_row()).over(each).alias("prev"),
                        F.row_number().over(each).cast("long").alias("idx")).withColumn("_changed", _changed())
    walked = _paired(walked, F.max(F.when(~F.col("_changed"), F.col("idx"))).over(each)).drop("_changed")
    if busy is None:
        return walked
    return walked.unionByName(_walk_stretches(sides.join(busy, "tx_id", "left_semi"), most))


def pairs(walked: DataFrame) -> DataFrame:
    """One row per pair: the order row and the receipt it consumed."""
    p = walked.filter(F.col("paired"))
    is_receipt = F.col("side") == RECEIPT_SIDE
    return p.select(
        "tx_id",
        F.when(is_receipt, F.col("prev.order_id")).otherwise(F.col("order_id")).alias("order_id"),
        F.when(is_receipt, F.col("prev.seq")).otherwise(F.col("seq")).alias("order_seq"),
        F.when(is_receipt, F.col("seq")).otherwise(F.col("prev.seq")).alias("receipt_seq"),
        F.when(is_receipt, F.col("pay_channel")).otherwise(F.col("prev.pay_channel")).alias("pay_channel"),
        F.when(is_receipt, F.col("prev.event_time")).otherwise(F.col("event_time")).alias("pay_time"),
        F.when(is_receipt, F.col("event_time")).otherwise(F.col("prev.event_time")).alias("receipt_time"))


def order_receipt_match_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of order rows and receipts, each row used at most once."""
    walked = walk_pairs(read_log(spark, data_dir, "order_log"), read_log(spark, data_dir, "receipt_log"))
    return pairs(walked).select("tx_id", "order_id", "order_seq", "receipt_seq", "pay_channel")


def payment_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each payment to its paired receipt (negative if earlier)."""
    walked = walk_pairs(read_log(spark, data_dir, "order_log"), read_log(spark, data_dir, "receipt_log"))
    return pairs(walked).select("tx_id", "order_id", "order_seq", "receipt_seq", "pay_time", "receipt_time",
                                (F.col("receipt_time") - F.col("pay_time")).alias("latency_s"))


def waiting_sides(walked: DataFrame) -> DataFrame:
    """The rows still waiting at the end, at most one for each id, in the
    columns of :func:`_sides`."""
    last = walked.groupBy("tx_id").agg(F.max_by(F.struct(_row().alias("row"), "paired"), "idx").alias("_last"))
    return last.filter(~F.col("_last.paired")).select("tx_id", "_last.row.*")


def pending_rows(walked: DataFrame) -> DataFrame:
    """Rows still waiting at the end: an id's last row when it did not pair.

    At most one row waits per id at any time, and it is always the id's
    latest row, so the last row per id (a partial aggregate) decides.
    """
    last = walked.groupBy("tx_id").agg(
        F.max(F.struct("seq", "side", "event_time", "paired")).alias("_last"))
    return last.filter(~F.col("_last.paired")).select(
        F.when(F.col("_last.side") == ORDER_SIDE, F.lit("order")).otherwise(F.lit("receipt")).alias("side"),
        "tx_id", F.col("_last.seq").alias("seq"), F.col("_last.event_time").alias("event_time"))


def order_receipt_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments without receipt and receipts without payment after pairing."""
    walked = walk_pairs(read_log(spark, data_dir, "order_log"), read_log(spark, data_dir, "receipt_log"))
    return pending_rows(walked)


def payment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events and receipts mapped to one event type and merged."""
    orders = read_log(spark, data_dir, "order_log").select(
        F.lit("order").alias("side"), "seq", "tx_id", "event_time", F.col("event_type").alias("detail"))
    receipts = read_log(spark, data_dir, "receipt_log").select(
        F.lit("receipt").alias("side"), "seq", "tx_id", "event_time", F.col("pay_channel").alias("detail"))
    return orders.unionByName(receipts)


def user_activity_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """One user timeline from the behaviour, ad-click and app-action logs."""
    behavior = read_log(spark, data_dir, "behavior_log").select(
        F.lit("behavior").alias("source"), "seq", "user_id", F.col("ts").alias("ts_s"),
        F.col("behavior").alias("action"))
    clicks = read_log(spark, data_dir, "ad_click_log").select(
        F.lit("click").alias("source"), "seq", "user_id", F.col("ts").alias("ts_s"), F.lit("click").alias("action"))
    apps = read_log(spark, data_dir, "app_actions").select(
        F.lit("app").alias("source"), "seq", "user_id", seconds_of_millis(F.col("ts")).alias("ts_s"),
        F.col("behavior").alias("action"))
    return behavior.unionByName(clicks).unionByName(apps)


# Reference SQL (DuckDB dialect).
_USABLE = "tx_id IS NOT NULL AND NOT regexp_full_match(tx_id, ' *')"
ORDER_RECEIPT_MATCH_SQL = f"""
SELECT tx_id, arg_min(order_id, seq) AS order_id FROM order_log
WHERE {_USABLE} AND tx_id IN (SELECT tx_id FROM receipt_log WHERE {_USABLE})
GROUP BY tx_id
"""
PAYMENT_TIMELINE_SQL = """
SELECT 'order' AS side, seq, tx_id, event_time, event_type AS detail FROM order_log
UNION ALL
SELECT 'receipt' AS side, seq, tx_id, event_time, pay_channel AS detail FROM receipt_log
"""
USER_ACTIVITY_UNION_SQL = """
SELECT 'behavior' AS source, seq, user_id, ts AS ts_s, behavior AS action FROM behavior_log
UNION ALL
SELECT 'click' AS source, seq, user_id, ts AS ts_s, 'click' AS action FROM ad_click_log
UNION ALL
SELECT 'app' AS source, seq, user_id, CAST(floor(ts / 1000) AS BIGINT) AS ts_s, behavior AS action FROM app_actions
"""


PAY_WITHIN = 15 * 60   # seconds an order may wait for its payment


def unpaid_orders(orders: DataFrame, within: int = PAY_WITHIN) -> DataFrame:
    """Orders whose payment did not come within ``within`` seconds of their
    first ``create`` event: order_id, create_time, first_pay_time (null when
    never paid). Event types are compared after trimming and case folding.
    Orders younger than that when the log ends may still be paid and are not
    reported.

    One grouped aggregate per order (earliest create, earliest pay), combined
    map-side; no join.
    """
    kind = F.lower(F.trim(F.col("event_type")))
    per_order = orders.groupBy("order_id").agg(
        F.min(F.when(kind == "create", F.col("event_time"))).alias("create_time"),
        F.min(F.when(kind == "pay", F.col("event_time"))).alias("first_pay_time"))
    late = F.col("first_pay_time").isNull() | (F.col("first_pay_time") > F.col("create_time") + F.lit(within))
    log_end = orders.agg(F.max("event_time")).first()[0]
    due = F.col("create_time") + F.lit(within) < F.lit(log_end).cast("long")
    return per_order.filter(F.coalesce(due & late, F.lit(False)))


def order_pay_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders not paid within 15 minutes of creation."""
    return unpaid_orders(read_log(spark, data_dir, "order_log"))


def order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order: when it was created, paid and confirmed by the
    payment provider, and whether it is unpaid, unconfirmed or settled."""
    orders, receipts = read_log(spark, data_dir, "order_log"), read_log(spark, data_dir, "receipt_log")
    kind = F.lower("event_type")
    orders = orders.filter(kind.isin("create", "pay")).select("order_id", "event_time", "tx_id", kind.alias("kind"))
    known = orders.groupBy("order_id").agg(
        F.min(F.when(F.col("kind") == "create", F.col("event_time"))).alias("created_at"),
        F.min(F.when(F.col("kind") == "pay", F.col("event_time"))).alias("paid_at"))
    payments = orders.filter((F.col("kind") == "pay") & usable_tx_id()).select("order_id", "tx_id").distinct()
    confirmed = receipts.filter(usable_tx_id()).groupBy("tx_id").agg(F.min("event_time").alias("receipt_at"))
    per_order = payments.join(confirmed, "tx_id", "left").groupBy("order_id") \
        .agg(F.count("*").alias("payments"), F.min("receipt_at").alias("receipt_at"))
    status = F.when(F.col("paid_at").isNull(), "unpaid").when(F.col("receipt_at").isNotNull(), "settled") \
        .otherwise("unconfirmed")
    return known.join(per_order, "order_id", "left").select(
        "order_id", "created_at", "paid_at", F.coalesce("payments", F.lit(0).cast("long")).alias("payments"),
        "receipt_at", status.alias("status"))


ORDER_LEDGER_SQL = """
WITH o AS (SELECT order_id, event_time, tx_id, lower(event_type) AS kind FROM order_log
           WHERE lower(event_type) IN ('create', 'pay')),
p AS (SELECT DISTINCT order_id, tx_id FROM o WHERE kind = 'pay' AND rtrim(tx_id, ' ') <> ''),
r AS (SELECT order_id, count(DISTINCT tx_id) AS payments, min(receipt_log.event_time) AS receipt_at
      FROM p LEFT JOIN receipt_log USING (tx_id) GROUP BY order_id),
k AS (SELECT order_id, min(event_time) FILTER (kind = 'create') AS created_at,
             min(event_time) FILTER (kind = 'pay') AS paid_at FROM o GROUP BY order_id)
SELECT order_id, created_at, paid_at, coalesce(payments, 0) AS payments, receipt_at,
       CASE WHEN paid_at IS NULL THEN 'unpaid' WHEN receipt_at IS NOT NULL THEN 'settled' ELSE 'unconfirmed' END AS status
FROM k LEFT JOIN r USING (order_id)
"""
ORDER_PAY_TIMEOUT_SQL = """
SELECT order_id, create_time, first_pay_time FROM (
  SELECT order_id,
         min(CASE WHEN lower(trim(event_type)) = 'create' THEN event_time END) AS create_time,
         min(CASE WHEN lower(trim(event_type)) = 'pay' THEN event_time END) AS first_pay_time
  FROM order_log GROUP BY order_id)
WHERE create_time IS NOT NULL AND (first_pay_time IS NULL OR first_pay_time > create_time + 900)
  AND create_time + 900 < (SELECT max(event_time) FROM order_log)
"""
