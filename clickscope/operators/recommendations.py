"""Products a user is likely to click next.

What is learned is how often a click on one product is followed by a click on
another within a session. A user's last click picks the followers; a product's
share of all clicks fills in where few moves are known:

    score(p) = (moves(last, p) + PRIOR * share(p)) / (moves(last) + PRIOR)

No user is paired with all products. Both rankings, by share and by followers of
a product, are numbered once. A user's best unclicked products are then the gaps
that their clicked ones leave at the top of each, and the ten best of both
together are the ten best of all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators.joins import broadcast_if_small
from clickscope.operators.pages import page_transitions
from clickscope.session import work_root

#: Moves that a product's share of all clicks weighs as much as.
PRIOR = 20.0
#: Parts that equally often clicked products are numbered in, each in one task.
NUMBERING_PARTS = 64


def ranked_products(clicks: DataFrame, products: DataFrame) -> DataFrame:
    """(product_id, share, position) of every product, the most clicked first.

    Positions run from 1 without gaps. They are added up from the sizes of groups
    of equal clicks, so no task sorts the whole catalogue.
    """
    known = products.select("product_id").where("product_id is not null").distinct()
    counted = (
        known.join(clicks.groupBy("product_id").agg(F.count("*").alias("clicks")), "product_id", "left")
        .fillna(0, ["clicks"])
        .withColumn("part", F.pmod(F.xxhash64("product_id"), F.lit(NUMBERING_PARTS)))
    )
    sizes = counted.groupBy("clicks", "part").agg(F.count("*").alias("size"))
    order = Window.orderBy(F.desc("clicks"), "part")
    before = sizes.select(
        "clicks",
        "part",
        (F.sum("size").over(order) - F.col("size")).alias("before"),
        F.sum(F.col("clicks") * F.col("size")).over(Window.partitionBy()).alias("total"),
    )
    within = F.row_number().over(Window.partitionBy("clicks", "part").orderBy("product_id"))
    return counted.join(before, ["clicks", "part"]).select(
        "product_id",
        F.when(F.col("total") > 0, F.col("clicks") / F.col("total")).otherwise(0.0).alias("share"),
        (F.col("before") + within).alias("position"),
    )


def product_moves(clicks: DataFrame) -> DataFrame:
    """(last, product_id, moves): clicks on ``last`` followed in their session by one
    on another product."""
    steps = page_transitions(clicks.select("session_id", F.col("product_id").alias("page_id"), "action_time"))
    return (
        steps.where("from_page <> to_page")
        .groupBy(F.col("from_page").alias("last"), F.col("to_page").alias("product_id"))
        .agg(F.sum("moves").alias("moves"))
    )


def first_gaps(users: DataFrame, taken: DataFrame, n: int) -> DataFrame:
    """``users`` with the first ``n`` ``position`` values, from 1, that ``taken``
    (user_id, position) leaves free.

    A taken position has ``position - its number`` free ones before it, so the
    k-th free one is k plus the taken ones with fewer than k before them.
    """
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("position"))
    skipped = [F.count(F.when(F.col("free") < k, 1)).alias(f"skipped{k}") for k in range(1, n + 1)]
    counts = taken.withColumn("free", F.col("position") - number).where(F.col("free") < n).groupBy("user_id").agg(*skipped)
    free = [F.lit(k) + F.coalesce(f"skipped{k}", F.lit(0)) for k in range(1, n + 1)]
    return users.join(counts, "user_id", "left").select(*users.columns, F.explode(F.array(*free)).alias("position"))


def _score(moves: Column | float) -> Column:
    return (moves + PRIOR * F.col("share")) / (F.col("outgoing") + PRIOR)


def product_recommendations(actions: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """(user_id, rank, product_id, score): each clicking user's ``n`` likeliest new products.

    Clicks count if their product is in ``products``. Clicks without a user teach
    popularity and moves, those without a readable time only popularity. A user who
    has clicked all but a few products gets those few, and one who has clicked all
    gets no row. Equal scores are ordered by product.
    """
    work_root(actions.sparkSession)
    known = products.select("product_id").distinct()
    clicks = actions.select("user_id", "session_id", "action_time", F.col("click_product_id").alias("product_id")).join(
        broadcast_if_small(known), "product_id", "left_semi"
    )
    ranked = ranked_products(clicks, products).checkpoint()
    moves = product_moves(clicks).checkpoint()
    outgoing = moves.groupBy("last").agg(F.sum("moves").alias("outgoing"))
    by_product = broadcast_if_small(ranked)

    best_first = Window.partitionBy("last").orderBy(F.desc("score"), "product_id")
    followers = (
        moves.join(outgoing, "last")
        .join(by_product, "product_id")
        .select("last", "product_id", _score(F.col("moves")).alias("score"))
        .withColumn("position", F.row_number().over(best_first))
        .checkpoint()
    )
    followers = broadcast_if_small(followers)

    clicked = (
        clicks.where("user_id is not null")
        .groupBy("user_id", "product_id")
        .agg(F.max("action_time").alias("at"))
        .checkpoint()
    )
    users = clicked.groupBy("user_id").agg(F.max(F.struct("at", "product_id"))["product_id"].alias("last"))
    users = users.join(broadcast_if_small(outgoing), "last", "left").fillna(0, ["outgoing"]).checkpoint()

    popular = first_gaps(users, clicked.join(by_product, "product_id").select("user_id", "position"), n)
    popular = popular.join(by_product, "position").select("user_id", "product_id", _score(F.lit(0)).alias("score"))
    seen = clicked.join(users.select("user_id", "last"), "user_id").join(followers, ["last", "product_id"])
    following = first_gaps(users.select("user_id", "last"), seen.select("user_id", "position"), n)
    following = following.join(followers, ["last", "position"]).select("user_id", "product_id", "score")

    # A follower among the popular ones has its full score in the other list.
    offers = popular.unionByName(following).groupBy("user_id", "product_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id"))
    return offers.withColumn("rank", rank).where(F.col("rank") <= n).select("user_id", "rank", "product_id", "score")
