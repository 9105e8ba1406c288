"""Products sold together and movie recommendations against plain versions, on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.plans import plan_text
from tierline.operators.baskets import order_products, products_sold_together
from tierline.operators.platform import latest_ratings, movie_rating_summary
from tierline.operators.recommendations import DIRECTOR_WEIGHT, recommend_movies
from tierline.plans.platform_jobs import movie_recommendations_job
from tierline.sources.tables import read_table


@pytest.mark.parametrize("part", [1000, 7])
def test_pairs_equal_plain_count_with_one_very_large_order(spark, part):
    draw = random.Random(1)
    lines = [(f"o{draw.randrange(40)}", f"p{draw.randrange(12)}") for _ in range(200)] + [("big", f"p{k}") for k in range(60)]
    orders = defaultdict(set)
    for order, product in lines:
        orders[order].add(product)
    held = Counter(p for products in orders.values() for p in products)
    both = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    items = order_products(spark.createDataFrame(lines, "order_id string, product string"))
    found = products_sold_together(items, len(orders), part)
    assert "CartesianProduct" not in plan_text(found) and "NestedLoop" not in plan_text(found)
    rows = {(r.product_a, r.product_b): r for r in found.collect()}
    assert {pair: r.orders for pair, r in rows.items()} == both
    for (a, b), r in rows.items():
        assert (r.orders_a, r.orders_b) == (held[a], held[b])
        assert r.lift == pytest.approx(both[a, b] * len(orders) / held[a] / held[b])


def ratings(spark):
    """Made-up ratings: few users and movies, so that some users have rated nearly all; one never gave a value."""
    draw = random.Random(2)
    rows = {
        (f"m{m}", f"u{u}"): (draw.choice([None, 1.0, 5.0, 8.0, 9.5]), f"d{m % 7}" if m % 5 else None)
        for u in range(12) for m in range(30) if draw.random() < (u + 1) / 12
    }
    rows["m1", "silent"] = (None, "d1")
    given = [(m, u, "t", d, r, None, None) for (m, u), (r, d) in rows.items()]
    return spark.createDataFrame(
        given, "imdb_id string, user_nickname string, movie_title string, movie_director string, rating double, comment string, rating_date date"
    ), rows


def plain_recommendations(rows, k):
    """Every user against every movie."""
    rated = {key: value for key, (value, _) in rows.items() if value is not None}
    mean = sum(rated.values()) / len(rated)

    def offsets(at, rest, weight=5.0):
        groups = defaultdict(list)
        for key, value in rated.items():
            if at(key) is not None:
                groups[at(key)].append(value - rest(key))
        return {group: sum(values) / (len(values) + weight) for group, values in groups.items()}

    director = {}
    for (movie, user), (value, name) in rows.items():
        if value is not None and name is not None:
            director[movie] = name
    movie = offsets(lambda key: key[0], lambda key: mean)
    user = offsets(lambda key: key[1], lambda key: mean + movie[key[0]])
    liking = offsets(
        lambda key: (key[1], director[key[0]]) if key[0] in director else None,
        lambda key: mean + movie[key[0]] + user[key[1]], DIRECTOR_WEIGHT,
    )
    for u in user:
        values = {m: mean + movie[m] + user[u] + liking.get((u, director.get(m)), 0) for m in movie if (m, u) not in rows}
        for rank, m in enumerate(sorted(values, key=lambda m: (-round(values[m], 9), m))[:k], 1):
            yield u, rank, m, min(10, max(0.5, values[m]))


def test_recommendations_equal_scoring_every_movie(spark):
    given, rows = ratings(spark)
    found = recommend_movies(given, given)
    assert "CartesianProduct" not in plan_text(found) and "NestedLoop" not in plan_text(found)
    got = {(r.user_nickname, r["rank"]): r.predicted_rating for r in found.collect()}
    want = {(u, rank): value for u, rank, _, value in plain_recommendations(rows, 10)}
    assert got.keys() == want.keys() and got == pytest.approx(want)
    assert not {(r.imdb_id, r.user_nickname) for r in found.collect()} & rows.keys()
    assert recommend_movies(given.limit(0), given).isEmpty()


def test_recommended_movies_are_rated_above_average(spark, sf_medium):
    given = read_table(spark, sf_medium, "ratings")
    current = latest_ratings(given)
    found = movie_recommendations_job(spark, sf_medium).cache()
    means = found.join(movie_rating_summary(current), "imdb_id")
    assert means.agg({"mean_rating": "avg"}).first()[0] > current.agg({"rating": "avg"}).first()[0]
    assert found.select("user_nickname", "imdb_id").distinct().count() == found.count()
    assert found.join(given, ["user_nickname", "imdb_id"], "left_semi").isEmpty()
