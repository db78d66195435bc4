"""Recommended products against a score of every user and product, and against later clicks."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from clickscope.operators.recommendations import PRIOR, product_recommendations, ranked_products
from clickscope.sources.tables import Tables
from tests import builders as b


def scored_one_by_one(rows: list[dict], products: set[int]) -> dict[int, list[tuple[int, float]]]:
    """Each user's ten best new products, by scoring all of them."""
    rows = [r for r in rows if r["click_product_id"] in products]
    shares = Counter(r["click_product_id"] for r in rows)
    sessions, clicked, moves = defaultdict(list), defaultdict(list), defaultdict(Counter)
    for r in rows:
        if r["action_time"]:
            sessions[r["session_id"]].append((r["action_time"], r["click_product_id"]))
        if r["user_id"] is not None:
            clicked[r["user_id"]].append((r["action_time"] or "", r["click_product_id"]))
    for steps in sessions.values():
        steps.sort()
        for (_, p), (_, q) in zip(steps, steps[1:], strict=False):
            if p != q:
                moves[p][q] += 1
    found = {}
    for user, steps in clicked.items():
        after = moves[max(steps)[1]]
        new = products - {p for _, p in steps}
        score = {p: (after[p] + PRIOR * (shares[p] / len(rows))) / (after.total() + PRIOR) for p in new}
        found[user] = sorted(score.items(), key=lambda x: (-round(x[1], 12), x[0]))[:10]
    return found


def test_recommendations_equal_scores_of_all_products(spark):
    # Made-up clicks: some without user, time or known product; user 1 clicked everything, user 2 all but three.
    rng = random.Random(5)
    products = set(range(1, 41))
    rows = [
        dict(
            session_id=f"s{rng.randrange(60)}",
            user_id=rng.choice([None, *range(3, 30)]),
            click_product_id=min(45, int(rng.paretovariate(0.6))),
            action_time=rng.choice([None] + [f"2024-03-0{rng.randint(1, 9)} 10:{rng.randrange(60):02}:{rng.randrange(60):02}"] * 9),
        )
        for _ in range(900)
    ]
    for user, last in ((1, 41), (2, 38)):
        rows += [dict(session_id=f"u{user}", user_id=user, click_product_id=p, action_time=f"2024-03-01 09:00:{p:02}") for p in range(1, last)]
    catalogue = b.products(spark, [(p, f"p{p}", None) for p in products])
    found = defaultdict(list)
    for r in product_recommendations(b.actions(spark, rows), catalogue).orderBy("user_id", "rank").collect():
        found[r.user_id].append((r.rank, r.product_id, round(r.score, 9)))
    expected = {
        user: [(i, p, round(s, 9)) for i, (p, s) in enumerate(best, 1)] for user, best in scored_one_by_one(rows, products).items() if best
    }
    scores = lambda lists: {user: [(rank, s) for rank, _, s in best] for user, best in lists.items()}  # equal scores may swap
    assert scores(found) == scores(expected)
    assert 1 not in found and sorted(p for _, p, _ in found[2]) == [38, 39, 40]


def test_positions_have_no_gaps(spark):
    clicks = spark.createDataFrame([(p,) for p in (3, 3, 3, 5, 5, 7)], "product_id bigint")
    catalogue = b.products(spark, [(p, None, None) for p in range(1, 301)])
    ranked = ranked_products(clicks, catalogue).orderBy("position").collect()
    assert [r.position for r in ranked] == list(range(1, 301)) and [r.product_id for r in ranked[:3]] == [3, 5, 7]


def test_no_clicks_give_no_recommendations(spark):
    catalogue = b.products(spark, [(1, None, None)])
    assert product_recommendations(b.actions(spark, []), catalogue).count() == 0
    row = dict(session_id="s", user_id=1, click_product_id=1, action_time="2024-03-01 09:00:00")
    assert product_recommendations(b.actions(spark, [row]), b.products(spark, [])).count() == 0


def test_recommendations_hold_later_clicks(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.1")
    early, late = (t.actions().where(x) for x in ("action_time < '2024-03-24'", "action_time >= '2024-03-24'"))
    offers = product_recommendations(early, t.products()).cache()
    pairs = lambda rows: rows.select("user_id", F.col("click_product_id").alias("product_id")).dropna().distinct()
    known = t.products().select("product_id").distinct()
    new = pairs(late).join(pairs(early), ["user_id", "product_id"], "left_anti").join(known, "product_id", "left_semi")
    new = new.join(offers.select("user_id").distinct(), "user_id", "left_semi")
    clicked = pairs(early).join(known, "product_id", "left_semi").groupBy("user_id").count()
    by_chance = new.join(clicked, "user_id").agg(F.sum(10 / (F.lit(known.count()) - F.col("count")))).first()[0]
    hits = new.join(offers, ["user_id", "product_id"]).count()
    assert hits > 10 * by_chance, (hits, by_chance)
