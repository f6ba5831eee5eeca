"""Jobs on how customers shop: against DuckDB, brute force and written answers. Small tables are made up here."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleshouse.jobs import shopping as jobs
from saleshouse.plans import forecast, people, shopping
from saleshouse.plans.warehouse import plain_text
from tests.compare import assert_same
from tests.conftest import duck

FACT = "customer_id long, product_id long, sold_at timestamp_ntz, quantity int, amount double"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", ["customer_visits", "customer_lifetime", "sales_cube"])
def test_job_matches_reference_sql(spark, data_root, folder, name):
    source = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, source), duck(source).execute(getattr(jobs, f"{name.upper()}_SQL")).fetchall(), digits=9)


def test_visits_at_the_limits(spark):
    at = lambda *t: dt.datetime(2025, 5, *t)
    times = [(1, 23, 40), (1, 23, 40), (2, 0, 9), (2, 0, 38), (2, 1, 8), (2, 9, 0)]
    fact = spark.createDataFrame([(1, p % 2 or None, at(*t), 1, 1.1) for p, t in enumerate(times)] + [(None, 1, at(1), 1, 1.0), (2, 1, None, 1, 1.0)], FACT)
    got = sorted(map(tuple, shopping.customer_visits(fact).collect()))
    assert got == [(1, at(1, 23, 40), at(2, 0, 38), 4, 1, 4.4), (1, at(2, 1, 8), at(2, 1, 8), 1, 0, 1.1), (1, at(2, 9), at(2, 9), 1, 1, 1.1)]
    assert shopping.customer_visits(fact.limit(0)).count() == 0


def test_visits_shuffle_sales_by_day_only(spark):
    fact = spark.createDataFrame([(1, 1, dt.datetime(2025, 5, 1, 9), 1, 1.0)], FACT)
    plan = shopping.customer_visits(fact)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 8 and "product_id" in plan


def test_products_bought_together(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(9), rng.randrange(7), dt.datetime(2025, 1, 1 + rng.randrange(3), 9), 1, 1.0) for _ in range(260)]
    baskets = {}
    for customer, product, sold_at, *_ in rows:
        baskets.setdefault((customer, sold_at), set()).add(product)
    buyers = {}
    for (customer, _), products in baskets.items():
        for n in range(1, 8):
            for chosen in combinations(sorted(products), n):
                buyers.setdefault(chosen, set()).add(customer)
    want = [(tuple(x for x in s if x != p), p, len(c), len(c) / len(buyers[tuple(x for x in s if x != p)]))
            for s, c in buyers.items() if len(s) > 1 and len(c) >= 5 for p in s]
    assert max(len(w[0]) for w in want) > 1
    fact = spark.createDataFrame(rows + [(None, 1, None, 1, 1.0)], FACT)
    assert_same(shopping.products_bought_together(fact, 5), want)
    assert shopping.products_bought_together(fact.limit(0)).count() == 0


@pytest.mark.parametrize("least", [1, 2, 3])
def test_bulk_buyers_count_once_and_build_no_sets(spark, least):
    """Baskets made up here: looked up or expanded, bulk buyers give the same sets, and a huge basket builds no pairs."""
    rng = random.Random(5)
    day = lambda: dt.datetime(2025, 1, 1 + rng.randrange(3), 9)
    rows = [(rng.randrange(12), rng.randrange(12), day(), 1, 1.0) for _ in range(70)]
    rows += [(c, p, day(), 1, 1.0) for c in (20, 21) for p in range(12) if rng.random() < .7]
    fact = spark.createDataFrame(rows, FACT)
    want = shopping.products_bought_together(fact, least).collect()
    assert len(want) > 5
    assert_same(shopping.products_bought_together(fact, least, bulk_basket=3), [tuple(r) for r in want])


def test_a_huge_basket_does_not_build_pairs(spark):
    """Three customers buy 6,000 products, but only one buys them on one day: 18 million pairs that no set needs."""
    at = F.make_timestamp_ntz(F.lit(2025), F.lit(1), F.lit(1), F.lit(9), F.lit(0), F.lit(0))
    sales = lambda customer, sold_at, n: spark.range(n).select(F.lit(customer).cast("long").alias("customer_id"), F.col("id").alias("product_id"), sold_at.alias("sold_at"))
    spread = at + F.make_dt_interval(days=F.col("id").cast("int"))
    fact = sales(1, at, 6000).union(sales(2, spread, 6000)).union(sales(3, spread, 6000)).union(sales(2, at, 3)).union(sales(3, at, 3))
    got = sorted((r.bought_with, r.product_id, r.customers) for r in shopping.products_bought_together(fact).collect())
    assert got == sorted([([x for x in s if x != p], p, 3) for s in ([0, 1], [0, 2], [1, 2], [0, 1, 2]) for p in s])


def test_buyers_in_period_are_near_the_exact_count(spark, sf01):
    exact = duck(sf01).execute(
        f"WITH f AS ({jobs.FACT_SALES_HISTORY_SQL}), b AS (SELECT DISTINCT sale_date AS d, customer_id AS c FROM f WHERE customer_id IS NOT NULL AND "
        "sale_date IS NOT NULL), p AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS e FROM b) "
        "SELECT e, count(DISTINCT c) FROM p LEFT JOIN b ON d BETWEEN e - 27 AND e GROUP BY e").fetchall()
    got = dict(map(tuple, jobs.buyers_in_period(spark, sf01).collect()))
    assert set(got) == {e for e, _ in exact} and all(abs(got[e] - n) <= 0.06 * n for e, n in exact)


def test_forecast_follows_its_recurrence(spark):
    rng = np.random.default_rng(6)
    first, end = dt.date(2025, 1, 3), dt.date(2025, 3, 9)
    n = (end - first).days + 1
    y = rng.integers(0, 9, n).astype(float)
    y[0] = 4
    rows = [(1, 1, dt.datetime.combine(first + dt.timedelta(days=i), dt.time(23)), 1, 1.0) for i in range(n) for _ in range(int(y[i]))]
    rows += [(1, 2, dt.datetime(2025, 3, 1), 5, 1.0), (1, 1, dt.datetime(2025, 3, 10), 5, 1.0), (1, None, dt.datetime(2025, 1, 1), 5, 1.0)]
    level = y[:7].mean()
    season, errors = dict(enumerate(y[:7] - level, 1)), {}
    for t in range(8, n + 1):
        errors[t] = y[t - 1] - level - season[t - 7]
        season[t] = season[t - 7] + 0.05 * errors[t]
        level += 0.05 * errors[t]
    want = [(1, end + dt.timedelta(days=h), max(0.0, level + season[n + h - 7]), np.mean([abs(errors[t]) for t in range(n - 27, n + 1)])) for h in range(1, 8)]
    assert_same(forecast.forecast_demand(spark.createDataFrame(rows, FACT), "2025-03-09"), want, digits=9)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_links_between_customers(spark):
    """Every pair compared by the written rules, on names and numbers made up here."""
    rng = random.Random(8)
    names = ["Ana Luz", "Ana  Luz", "ANA LÚZ", "Ana Cruz", "Bo", "B", "Bob", "José Conceição", "Jose Conceicao", "Josue Conceicao", "Li", None, ""]
    taxes = [None, None, "11111111111", "123", "12345678901", "12345678902", "12345678903"]
    rows = [(i, rng.choice(names), dt.date(1990, 1, rng.choice([1, 1, 2, 3, 4, 5])) if rng.random() < .5 else None, rng.choice(taxes[:4] if rng.random() < .3 else taxes[4:] + [str(10 ** 10 + i)]),
             rng.choice([None, "", f"{rng.randrange(40)}@example.com"])) for i in range(120)]
    table = spark.createDataFrame(rows, "customer_id long, name string, birth_date date, tax_id string, email string")
    plain = {r.customer_id: " ".join((r.p or "").split()) for r in table.select("customer_id", plain_text(table.name).alias("p")).collect()}
    number = {r[0]: r[3] if r[3] and len(r[3]) == 11 and len(set(r[3])) > 1 else None for r in rows}
    person = {r[0]: r[0] for r in rows}
    links = []
    for a, b in combinations(rows, 2):
        i, j = a[0], b[0]
        near = (a[4] and a[4] == b[4] or a[2] and a[2] == b[2]) and plain[i] and plain[j] and edit_distance(plain[i], plain[j]) <= 2
        if number[i] and number[i] == number[j] or near and not (number[i] and number[j]):
            links.append((i, j))
    for _ in rows:
        for i, j in links:
            person[i] = person[j] = min(person[i], person[j])
    assert 10 < len(set(person.values())) < 110
    assert sorted(map(tuple, people.link_customers(table).collect())) == sorted(person.items())
    assert people.link_customers(table.limit(0)).count() == 0


def test_names_find_all_similar_ones_with_few_probes(spark):
    """Names made up here, up to three random edits apart."""
    rng = random.Random(5)
    pairs = []
    for _ in range(400):
        a = b = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 14)))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(b) + 1)
            b = b[:at] + rng.choice(["", "a", "b", "c"]) + b[at + rng.randrange(2):]
        if b:
            pairs.append((a, b, edit_distance(a, b)))
    found = spark.createDataFrame(pairs, "a string, b string, edits int").select(
        "edits", F.arrays_overlap(people._pieces(F.col("a")), people._probes(F.col("b"))).alias("found"), F.size(people._probes(F.col("b"))).alias("probes")).collect()
    assert all(r.found for r in found if r.edits <= people.EDITS)
    assert max(r.probes for r in found) <= 19


def test_cube_counts_customers_without_copying_their_sales(spark, sf01):
    plan = jobs.sales_cube(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    below = plan.split("Expand", 1)[1]
    assert "Expand" not in below and "Window" in below and "distinct" not in plan
