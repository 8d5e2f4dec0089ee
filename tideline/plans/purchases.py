"""Purchase jobs: which ads and which acquisition channels lead to purchases
in the shop, and what to recommend to whom.

A purchase is a behaviour row that says exactly ``"buy"`` and has a user and a
time. Rows that were sent again (equal in everything but their arrival) count
once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.operators.running import RunAgg, running_ordered
from tideline.session import materialize
from tideline.sources.tables import read_log


def _once(log: DataFrame) -> DataFrame:
    """Each event once, with its first ``seq``."""
    fields = [c for c in log.columns if c not in ("seq", "arrived")]
    return log.groupBy(*fields).agg(F.min("seq").alias("seq"))


def purchases(behavior: DataFrame) -> DataFrame:
    """Distinct purchases of the behaviour log."""
    return _once(behavior.filter("behavior = 'buy' AND user_id IS NOT NULL AND ts IS NOT NULL"))


# --- ads -------------------------------------------------------------------------

def credit_last_click(bought: DataFrame, clicks: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Each purchase with its user's latest ad click at or before it.

    Purchases and clicks are put in one order of time, in which the latest
    click is a running maximum per user; a user with very many clicks is
    spread over several tasks.
    """
    clicked = F.struct(F.col("ts").alias("click_ts"), F.col("seq").alias("click_seq"), F.col("ad_id").alias("ad_id"))
    events = bought.select("user_id", "ts", "seq", "item_id", F.lit(1).alias("buys"),
                           F.lit(None).cast("struct<click_ts:bigint,click_seq:bigint,ad_id:bigint>").alias("click"))
    events = events.unionByName(_once(clicks).filter("user_id IS NOT NULL").select(
        "user_id", "ts", "seq", F.lit(None).cast("long").alias("item_id"), F.lit(0).alias("buys"),
        clicked.alias("click")))
    credited = running_ordered(materialize(events), ["user_id"], F.col("ts"), [RunAgg("last", "max", F.col("click"))],
                               tiebreak=["buys", "seq"], rows_per_bucket=rows_per_bucket)
    return credited.filter("buys = 1").select("seq", "user_id", "item_id", "ts", "last.click_seq", "last.ad_id",
                                              "last.click_ts")


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase, credited to the last ad its buyer clicked before."""
    return credit_last_click(purchases(read_log(spark, data_dir, "behavior_log")),
                             read_log(spark, data_dir, "ad_click_log"))


def purchases_per_ad(credited: DataFrame) -> DataFrame:
    """Purchases and buyers of each ad that led to any."""
    return credited.filter("click_seq IS NOT NULL").groupBy("ad_id").agg(
        F.count("*").alias("purchases"), F.count_distinct("user_id").alias("buyers"))


def run_ad_purchase_attribution(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the credited purchases and a table of purchases per ad."""
    ad_purchase_attribution(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/purchases")
    purchases_per_ad(spark.read.parquet(f"{out_dir}/purchases")).write.mode("overwrite").parquet(f"{out_dir}/ads")


AD_PURCHASE_ATTRIBUTION_SQL = """
WITH b AS (SELECT min(seq) AS seq, user_id, item_id, ts FROM behavior_log
           WHERE behavior = 'buy' AND user_id IS NOT NULL AND ts IS NOT NULL
           GROUP BY user_id, item_id, category_id, ts),
c AS (SELECT min(seq) AS seq, user_id, ad_id, ts FROM ad_click_log GROUP BY user_id, ad_id, province, city, ts)
SELECT b.seq, b.user_id, b.item_id, b.ts, c.seq AS click_seq, c.ad_id, c.ts AS click_ts
FROM b LEFT JOIN c ON c.user_id = b.user_id AND c.ts <= b.ts
QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.ts DESC NULLS LAST, c.seq DESC) = 1
"""


# --- acquisition channels ----------------------------------------------------------

def purchases_of_installers(actions: DataFrame, bought: DataFrame) -> DataFrame:
    """Per channel: users whose first install came through it, those of them
    who bought something since, and their purchases."""
    installs = actions.filter("behavior = 'install' AND user_id IS NOT NULL").groupBy("user_id").agg(
        F.min(F.struct("ts", "seq", "channel")).alias("first")).select("user_id", "first.channel", "first.ts")
    installs = materialize(installs)
    # Installs are in milliseconds, purchases in seconds.
    since = bought.select("user_id", (F.col("ts").cast("decimal(20,0)") * 1000).alias("bought_at")) \
        .join(installs, "user_id").filter(F.col("bought_at") >= F.col("ts"))
    buyers = since.groupBy("user_id", "channel").agg(F.count("*").alias("purchases"))
    nothing = F.lit(0).cast("long")
    users = installs.select("channel", F.lit(1).alias("installers"), F.lit(0).alias("buyers"), nothing.alias("purchases"))
    users = users.unionByName(buyers.select("channel", F.lit(0).alias("installers"), F.lit(1).alias("buyers"), "purchases"))
    return users.groupBy("channel").agg(*[F.sum(c).alias(c) for c in ("installers", "buyers", "purchases")])


def channel_install_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What users bought after installing the app, by acquisition channel."""
    return purchases_of_installers(read_log(spark, data_dir, "app_actions"),
                                   purchases(read_log(spark, data_dir, "behavior_log")))


CHANNEL_INSTALL_PURCHASES_SQL = """
WITH i AS (SELECT user_id, channel, ts FROM app_actions WHERE behavior = 'install' AND user_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) = 1),
b AS (SELECT DISTINCT user_id, item_id, category_id, ts FROM behavior_log
      WHERE behavior = 'buy' AND user_id IS NOT NULL AND ts IS NOT NULL),
u AS (SELECT i.user_id, i.channel, count(b.ts) AS n
      FROM i LEFT JOIN b ON b.user_id = i.user_id AND b.ts * 1000 >= i.ts GROUP BY i.user_id, i.channel)
SELECT channel, count(*) AS installers, count(*) FILTER (n > 0) AS buyers, CAST(sum(n) AS BIGINT) AS purchases
FROM u GROUP BY channel
"""


# --- recommendations -----------------------------------------------------------------

#: How much each behaviour says about a user's interest.
INTEREST = {"pv": 1, "fav": 3, "cart": 4, "buy": 5}
RECOMMENDED = 10
#: Categories of users, each with some items, that a task ranks.
ROWS_PER_TASK = 200_000


def recommend_items(behavior: DataFrame, k: int = RECOMMENDED, weights: Mapping[str, int] = INTEREST) -> DataFrame:
    """The ``k`` items each user is likeliest to want and hasn't bought.

    A user's interest in a category is its share of all they did. An item's
    appeal is its share of what all users did in its category, where a user
    counts once for each behaviour, so that no crawler makes an item popular.
    The score is their product; of equal scores, the smaller item id comes
    first. Users who never touched an item with a category get nothing.

    Items come in blocks of ``k`` by appeal. For each category, a user meets
    the first block, and one more for every ``k`` items bought there. That is
    enough to find the best ``k`` exactly without pairing users with items.

    The blocks that anyone meets are few and go to the users, so that a user's
    candidates are made and ranked in one place. Only the best of them move on:
    ``k``, and one more for every item the user bought.
    """
    weight = F.coalesce(*[F.when(F.col("behavior") == name, value) for name, value in weights.items()])
    acts = behavior.filter("user_id IS NOT NULL AND item_id IS NOT NULL").withColumn("weight", weight) \
        .filter("weight IS NOT NULL").groupBy("user_id", "item_id", "category_id", "behavior") \
        .agg(F.first("weight").alias("weight"), F.count("*").alias("n"))
    acts = materialize(acts)
    # An item listed under several categories belongs to its most frequent one.
    listed = acts.filter("category_id IS NOT NULL").groupBy("item_id", "category_id").agg(F.sum("n").alias("n"))
    category = listed.groupBy("item_id").agg(F.max(F.struct("n", -F.col("category_id"))).alias("best")) \
        .select("item_id", (-F.col("best.col2")).alias("category"))
    appeal = acts.select("user_id", "item_id", "behavior", "weight").distinct() \
        .groupBy("item_id").agg(F.sum("weight").alias("appeal")).join(category, "item_id")
    by_appeal = Window.partitionBy("category").orderBy(F.desc("appeal"), "item_id")
    items = materialize(appeal.withColumn("place", F.row_number().over(by_appeal) - 1)
                        .withColumn("appeal", F.col("appeal") / F.sum("appeal").over(Window.partitionBy("category"))))
    owned = acts.groupBy("user_id", "item_id").agg(
        F.sum(F.col("weight") * F.col("n")).alias("interest"), F.max(F.col("behavior") == "buy").alias("bought"))
    owned = materialize(owned.join(items.select("item_id", "category"), "item_id"))
    users = materialize(owned.groupBy("user_id", "category").agg(F.sum("interest").alias("interest"),
                                                                 F.count_if("bought").alias("bought")))
    last_block = F.ceil(F.col("bought") / k).cast("int")
    met = users.groupBy("category").agg(F.max(last_block).alias("last"))
    blocks = materialize(items.withColumn("block", F.floor(F.col("place") / k).cast("int")).join(met, "category")
                         .filter("block <= last").select("category", "block", "item_id", "appeal"))
    user = Window.partitionBy("user_id")
    wanted = users.repartition(users.count() // ROWS_PER_TASK + 1, "user_id").select(
        "user_id", "category", (F.col("interest") / F.sum("interest").over(user)).alias("interest"),
        F.sum("bought").over(user).alias("owned"), last_block.alias("last"))
    # Shares come first: a user's rows multiply here.
    wanted = wanted.withColumn("block", F.explode(F.sequence(F.lit(0), "last"))).drop("last")
    best = user.orderBy(F.desc("score"), "item_id")
    found = wanted.join(blocks, ["category", "block"]).withColumn("score", F.col("interest") * F.col("appeal")) \
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= F.col("owned") + k) \
        .select("user_id", "item_id", "score")
    new = found.join(owned.filter("bought").select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    return new.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .select("user_id", "rank", "item_id", "score")


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten items for each shop user that they haven't bought yet."""
    return recommend_items(read_log(spark, data_dir, "behavior_log"))


# Every user with every item of the categories they touched.
ITEM_RECOMMENDATIONS_SQL = """
WITH a AS (SELECT *, CASE behavior WHEN 'pv' THEN 1 WHEN 'fav' THEN 3 WHEN 'cart' THEN 4 ELSE 5 END AS w
           FROM behavior_log WHERE behavior IN ('pv', 'fav', 'cart', 'buy') AND user_id IS NOT NULL
           AND item_id IS NOT NULL),
c AS (SELECT item_id, category_id AS category FROM a WHERE category_id IS NOT NULL GROUP BY item_id, category_id
      QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, category_id) = 1),
p AS (SELECT item_id, sum(w) AS w FROM (SELECT DISTINCT user_id, item_id, behavior, w FROM a) GROUP BY item_id),
i AS (SELECT item_id, category, w / sum(w) OVER (PARTITION BY category) AS appeal FROM p JOIN c USING (item_id)),
u AS (SELECT user_id, category, sum(w) / sum(sum(w)) OVER (PARTITION BY user_id) AS interest
      FROM a JOIN c USING (item_id) GROUP BY user_id, category)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY interest * appeal DESC, item_id) AS INTEGER) AS rank,
       item_id, interest * appeal AS score
FROM u JOIN i USING (category)
WHERE NOT EXISTS (SELECT 1 FROM a WHERE behavior = 'buy' AND a.user_id = u.user_id AND a.item_id = i.item_id)
QUALIFY rank <= 10
"""
