"""Small made-up tables with written answers for the operators' edge cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleshouse.functions.columns import age_band
from saleshouse.operators import distributions as dist
from saleshouse.operators.incremental import latest_per_key, newer_than, upsert, valid_sales
from saleshouse.operators.ranking import continue_keys, top_k
from saleshouse.plans import reports, warehouse
from saleshouse.sources.tables import StoredTable

T1, T2, T3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
ROW = "k bigint, v string, processed_at timestamp_ntz"


@pytest.mark.parametrize("broadcast_bytes", [None, 1 << 30], ids=["shuffled", "broadcast"])
def test_upsert_newer_wins_and_null_keys(spark, broadcast_bytes):
    target = spark.createDataFrame(
        [(1, "a", T2), (2, "a", T2), (3, "a", T2), (4, "a", T2), (6, "a", T2), (7, "a", None), (None, "a", T2)],
        ROW)
    source = spark.createDataFrame(
        [(1, "b", T3), (2, "b", T2), (3, "b", T1), (5, "b", T1), (6, None, T3), (7, "b", T3), (None, "b", T3)],
        ROW)
    merged = upsert(target, source, "k", "processed_at", broadcast_bytes=broadcast_bytes)
    got = sorted(merged.collect(), key=lambda r: (r.k is None, r.k or 0, r.v or ""))
    assert [tuple(r) for r in got] == [
        (1, "b", T3), (2, "a", T2), (3, "a", T2), (4, "a", T2), (5, "b", T1), (6, None, T3), (7, "a", None),
        (None, "a", T2), (None, "b", T3)]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", T2), (2, "b", T1)], ROW)
    once = upsert(target, target, "k", "processed_at")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, target.collect()))


def test_incremental_filter_is_strict(spark):
    rows = spark.createDataFrame([(1, "x", T1), (2, "y", T2), (3, "z", T3)], ROW)
    assert [r.k for r in newer_than(rows, T2).collect()] == [3]
    assert newer_than(rows, None).count() == 3


def test_valid_sales(spark):
    sales = spark.createDataFrame([(1, 10.0), (0, 10.0), (1, 0.0), (-1, -10.0), (None, 10.0)],
                                  "quantity int, amount double")
    assert [tuple(r) for r in valid_sales(sales).collect()] == [(1, 10.0)]


def test_month_bounded_fact(spark):
    sales = spark.createDataFrame(
        [(1, 1, 1, 1, 1.0, 1.0, dt.datetime(2024, 2, 29, 23, 59, 59), T1),
         (2, 1, 1, 1, 1.0, 1.0, dt.datetime(2024, 3, 1), T1),
         (3, 1, 1, 1, 1.0, 1.0, dt.datetime(2024, 4, 2, 9), T1)],
        "order_id bigint, customer_id bigint, product_id bigint, quantity int, unit_price double, "
        "amount double, sold_at timestamp_ntz, processed_at timestamp_ntz")
    fact = warehouse.fact_sales(sales, at=T3, as_of="2024-03-15")
    assert sorted(r.order_id for r in fact.collect()) == [2, 3]


def test_newest_per_key_breaks_ties_on_other_columns(spark):
    rows = spark.createDataFrame([(1, "a", T1), (1, "b", T2), (1, "c", T2)], ROW)
    got = latest_per_key(rows, "k", "processed_at", ["v"]).collect()
    assert [tuple(r) for r in got] == [(1, "c", T2)]


def test_invalid_correction_keeps_earlier_valid_sale(spark):
    bronze = spark.createDataFrame(
        [(1, 7, 3, 2, 5.0, 10.0, T1, T1, "a.csv"), (1, 7, 3, 0, 5.0, 0.0, T1, T2, "b.csv")],
        "order_id bigint, customer_id bigint, product_id bigint, quantity int, unit_price double, "
        "amount double, sold_at timestamp_ntz, processed_at timestamp_ntz, source_file string")
    silver = warehouse.load_silver(warehouse.SALES, bronze)
    assert [(r.quantity, r.processed_at) for r in silver.collect()] == [(2, T1)]


def test_time_dimension_grain(spark):
    sales = spark.createDataFrame([(dt.datetime(2024, 5, 1, 9),), (dt.datetime(2024, 5, 1, 9),),
                                   (dt.datetime(2024, 5, 1, 10),)], "sold_at timestamp_ntz")
    calendar = warehouse.dim_time(sales)
    assert calendar.count() == 2
    assert {r.weekday for r in calendar.collect()} == {"Wed"}


def test_continue_keys(spark):
    new = spark.createDataFrame([("f", 3), ("f", 1), ("f", 2)], "file string, line int")
    got = continue_keys(new, 41, ["file"], ["line"], "id").orderBy("line").collect()
    assert [r.id for r in got] == [42, 43, 44]
    got = continue_keys(new, 0, ["file"], ["line"], "id").orderBy("line").collect()
    assert [r.id for r in got] == [1, 2, 3]


def test_continue_keys_across_buckets(spark):
    new = spark.createDataFrame([("b", i) for i in range(5)] + [("a", i) for i in range(3)], "file string, line int")
    got = continue_keys(new, 10, ["file"], ["line"], "id").orderBy("id").collect()
    assert [(r.file, r.line, r.id) for r in got] == (
        [("a", i, 11 + i) for i in range(3)] + [("b", i, 14 + i) for i in range(5)])


def test_age_bands(spark):
    ages = spark.createDataFrame([(19,), (20,), (29,), (30,), (59,), (60,), (None,), (-3,), (999,)], "age int")
    got = [r.b for r in ages.select(age_band("age").alias("b")).collect()]
    assert got == ["<20", "20-29", "20-29", "30-39", "50-59", "60+", "60+", "<20", "60+"]


def test_top_k_ties_go_to_smaller_keys(spark):
    rows = spark.createDataFrame([(k, 5.0) for k in range(1, 12)], "k bigint, m double")
    assert [r.k for r in top_k(rows, "m", ["k"], 10).collect()] == list(range(1, 11))


FACT = ("order_id bigint, customer_id bigint, product_id bigint, sold_at timestamp_ntz, sale_date date, "
        "quantity int, unit_price double, amount double, processed_at timestamp_ntz, loaded_at timestamp_ntz")


def _fact(spark, rows):
    full = [(o, c, p, ts, ts.date() if ts else None, q, None, a, T1, T1) for o, c, p, ts, q, a in rows]
    return spark.createDataFrame(full, FACT)


def test_ticket_is_ratio_of_sums_or_per_row(spark):
    fact = _fact(spark, [(1, 1, 9, T1, 1, 10.0), (2, 1, 9, T1, 3, 60.0)])
    assert top_k(reports.top_products_by_ticket(fact), "avg_ticket", ["product_id"]).first().avg_ticket == 17.5
    customers = spark.createDataFrame([(1, 30)], "customer_id bigint, age int")
    assert sorted(r.unit_ticket for r in reports.age_vs_ticket(fact, customers).collect()) == [10.0, 20.0]


def test_distinct_orders_versus_order_rows(spark):
    ts = dt.datetime(2024, 1, 5, 10)
    fact = _fact(spark, [(1, 1, 1, ts, 1, 1.0), (1, 1, 1, ts.replace(minute=5), 1, 1.0)])
    assert reports.daily_orders(fact).first().orders == 1
    assert reports.orders_by_hour(fact).first().orders == 2


def test_weekday_report_has_seven_rows(spark):
    fact = _fact(spark, [(1, 1, 1, dt.datetime(2024, 1, 7, 12), 1, 9.5)])
    rows = reports.revenue_by_weekday(spark, fact).collect()
    assert [r.weekday_name for r in rows] == ["Dom", "Seg", "Ter", "Qua", "Qui", "Sex", "Sáb"]
    assert [r.revenue for r in rows] == [9.5, None, None, None, None, None, None]


def test_box_summary_example(spark):
    values = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4, 100)], "g string, v double")
    row = dist.box_summary(values, "g", "v").first()
    assert (row.n, row.q1, row.median, row.q3) == (5, 2.0, 3.0, 4.0)
    assert (row.whisker_low, row.whisker_high, row.outliers) == (1.0, 4.0, 1)
    out = dist.box_outliers(values.withColumn("id", F.monotonically_increasing_id()), "g", "v", ["id"])
    assert [r.v for r in out.collect()] == [100.0]


def test_buckets_keep_order_at_the_extremes(spark):
    import sys
    values = [float("-inf"), -1e300, -3.5, -sys.float_info.min, 0.0, 5e-324, 1.0, 1.0000001, 2.0, 1e300,
              float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.b for r in df.select(dist.value_bucket("v").alias("b")).collect()]
    assert got == sorted(got)


def test_quantiles_against_numpy_on_spread_values(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.lognormal(5, 2, 3000), -rng.lognormal(2, 1, 500), np.zeros(20)])
    rows = [("a" if i % 3 else "b", float(v)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in dist.box_summary(df, "g", "v").collect()}
    for g in ("a", "b"):
        x = np.array([v for k, v in rows if k == g])
        q1, med, q3 = np.quantile(x, [0.25, 0.5, 0.75])
        assert got[g].n == len(x)
        assert got[g].q1 == pytest.approx(q1, rel=1e-12)
        assert got[g].median == pytest.approx(med, rel=1e-12)
        assert got[g].q3 == pytest.approx(q3, rel=1e-12)
        lf, hf = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert got[g].outliers == int(((x < lf) | (x > hf)).sum())


def test_histogram_integers_and_constant(spark):
    ints = spark.createDataFrame([(float(i),) for i in range(21)], "v double")
    rows = dist.histogram(spark, ints, "v").collect()
    assert [r.n for r in rows] == [1] * 19 + [2]
    same = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "v double")
    rows = dist.histogram(spark, same, "v").collect()
    assert rows[0].lower == 4.5 and rows[-1].upper == 5.5
    assert [r.bin for r in rows if r.n] == [11] and sum(r.n for r in rows) == 3
    assert dist.density(spark, same, "v").count() == 0


def test_density_matches_numpy(spark):
    import numpy as np
    x = np.array([1.0, 2.0, 2.0, 3.0, 7.0, 8.0, 20.0])
    df = spark.createDataFrame([(float(v),) for v in x], "v double")
    rows = dist.density(spark, df, "v").collect()
    h = x.std(ddof=1) * len(x) ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 200)
    expected = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(1) / (len(x) * h * np.sqrt(2 * np.pi))
    assert len(rows) == 200
    assert [r.density for r in rows] == pytest.approx(expected.tolist(), rel=1e-9)


def test_schema_evolution_keeps_stored_columns(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"))
    table.write(spark.createDataFrame([(1, "x")], "a int, b string"))
    table.write(spark.createDataFrame([(2, 3.0)], "a int, c double"), evolve=True)
    got = table.read()
    assert got.columns == ["a", "b", "c"]
    assert [tuple(r) for r in got.collect()] == [(2, None, 3.0)]


def test_quotes_in_landed_lines(spark):
    """Made-up lines: a very long quoted field, a quote inside a field, and one that is never closed."""
    from saleshouse.plans.audits import quarantine_malformed_lines

    good = "1,2,3,4,5.0,6.0,2025-01-01 10:00:00"
    bad = {2: good, 3: '"' + "a" * 100_000 + '",2,3,4,5.0,6.0,2025-01-01 10:00:00', 4: '6"a,b"c,2,3,4,5.0,6.0,2025-01-01 10:00:00',
           5: '1,2,"3,4,5.0,6.0,2025-01-01 10:00:00', 6: '"1","2",3,4,5.0,6.0,"2025-01-01 10:00:00"',
           7: '"' + '""' * 50_000 + ',",2,3,4,5.0,6.0,2025-01-01 10:00:00'}
    lines = spark.createDataFrame([("f", "sales", n, line) for n, line in bad.items()], "file_name string, feed string, line_no int, line string")
    found = {r.line_no: r.reason for r in quarantine_malformed_lines(lines).collect()}
    assert found == {3: "bad_value", 4: "field_count", 5: "field_count", 7: "bad_value"}


def test_conformed_customers(spark):
    """Made-up attributes in odd spellings; conforming again changes nothing."""
    from saleshouse.plans.warehouse import conform_customers

    rows = [(" Ana\u00a0", " masculino", "VIU\u0301VO ", "sp", "A@B.C", "123.456.789-01"), ("\t", "Outro", "vi\u00favo", "S\u00e3", None, "12-3"),
            (None, "FEMININO", "Viuvo", "sao", " x ", "123 456 789 01 ")]
    table = spark.createDataFrame(rows, "name string, gender string, marital_status string, state string, email string, tax_id string")
    once = conform_customers(table)
    assert list(map(tuple, once.collect())) == [
        ("Ana", "Masculino", "Vi\u00favo", "SP", "a@b.c", "12345678901"), ("", "Outro", "Vi\u00favo", "S\u00e3", None, "12-3"),
        (None, "Feminino", "Vi\u00favo", "sao", "x", "12345678901")]
    assert conform_customers(once).collect() == once.collect()


def test_continue_keys_numbers_rows_without_a_bucket(spark):
    new = spark.createDataFrame([("a", 1), (None, 2), (None, 3)], "file string, line int")
    got = continue_keys(new, 5, ["file"], ["line"], "id").orderBy("id").collect()
    assert [(r.file, r.line, r.id) for r in got] == [(None, 2, 6), (None, 3, 7), ("a", 1, 8)]
