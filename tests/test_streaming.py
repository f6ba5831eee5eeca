"""Ingestion from landed CSV files: parsing rules, restarts from the checkpoint, named tables.

All delivery files here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os



from saleshouse.jobs import ingestion
from saleshouse.plans import audits
from saleshouse.sources.feeds import SALES

HEADER = "order_id,customer_id,product_id,quantity,unit_price,amount,sold_at"


def _land(landing, feed, name, lines, folder=True):
    """Write a made-up delivery, as a Hive-style folder of one part file or as a plain file."""
    if folder:
        path = os.path.join(landing, feed, f"file_name={name}")
        os.makedirs(path, exist_ok=True)
        path = os.path.join(path, "part-00000.txt")
    else:
        os.makedirs(os.path.join(landing, feed), exist_ok=True)
        path = os.path.join(landing, feed, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def test_parsing_rules(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(landing, "sales", "sales_20260101_000_0.csv", [
        "﻿" + HEADER + "\r",
        '1,2,3,4,5.5,"6,5",2026-01-01 08:00:00\r',
        "2,2,3,4,5.5,6.5,02/01/2026 08:00:00\r",
        "\r",
        "3,2,3,4,5.5\r",
        "4,2,3,4,5.5,6.5,2026-01-01 08:00:00,extra\r",
        '5,"x ""y"" z",3,4,5.5,6.5,2026-01-01 09:30:00\r',
        "",
    ])
    rows = {r.order_id: r for r in ingestion.stream_bronze(spark, landing, "sales").collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[1].amount is None and rows[1].sold_at == dt.datetime(2026, 1, 1, 8)
    assert rows[2].sold_at is None and rows[2].amount == 6.5
    assert rows[3].amount is None and rows[3].sold_at is None
    assert rows[4].sold_at == dt.datetime(2026, 1, 1, 8)
    assert rows[5].customer_id is None
    assert {r.source_file for r in rows.values()} == {"sales_20260101_000_0.csv"}
    assert len({r.processed_at for r in rows.values()}) == 1
    typed = ingestion.read_feed_typed(spark, landing)
    stream_rows = sorted(tuple(r) for r in ingestion.stream_bronze(spark, landing, "sales")
                         .select(*SALES.bronze_columns).collect())
    assert sorted(map(tuple, typed.collect())) == stream_rows


def test_restart_takes_each_file_once(spark, tmp_path):
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")
    table, checkpoint = f"{run}/table", f"{run}/checkpoint"
    first = [HEADER, "1,1,1,1,1.0,1.0,2026-01-01 08:00:00", "2,1,1,1,1.0,1.0,2026-01-01 08:00:01"]
    _land(landing, "sales", "sales_20260101_000_0.csv", first, folder=False)
    ingestion.drain_into_bronze(spark, landing, "sales", table, checkpoint)
    assert spark.read.parquet(table).count() == 2
    _land(landing, "sales", "sales_20260101_000_0.csv", first, folder=False)
    ingestion.drain_into_bronze(spark, landing, "sales", table, checkpoint)
    assert spark.read.parquet(table).count() == 2
    _land(landing, "sales", "sales_20260102_000_0.csv", [HEADER, "3,1,1,1,1.0,1.0,2026-01-02 08:00:00"],
          folder=False)
    ingestion.drain_into_bronze(spark, landing, "sales", table, checkpoint)
    stored = spark.read.parquet(table)
    assert sorted(r.order_id for r in stored.collect()) == [1, 2, 3]
    stamps = {r.source_file: r.processed_at for r in stored.select("source_file", "processed_at").collect()}
    assert stamps["sales_20260102_000_0.csv"] > stamps["sales_20260101_000_0.csv"]


def _part(landing, delivery, part, write, order_ids):
    """Write one part file of a made-up sales delivery, named as Spark names the files of one write."""
    folder = os.path.join(landing, "sales", f"file_name={delivery}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"part-{part:05d}-{write * 8}-{write * 4}-{write * 4}-{write * 4}-{write * 12}.c000.txt"), "w") as f:
        f.write("\n".join([HEADER] + [f"{n},1,1,1,1.0,1.0,2026-01-01 08:00:00" for n in order_ids]) + "\n")


def test_a_delivery_folder_landed_again_is_not_taken_twice(spark, tmp_path):
    landing, table, checkpoint = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "checkpoint")

    def taken():
        ingestion.drain_into_bronze(spark, landing, "sales", table, checkpoint)
        return sorted(r.order_id for r in ingestion.bronze_rows(spark, table, "sales").collect())

    _part(landing, "a.csv", 0, "a", [1, 2])
    assert taken() == [1, 2]
    _part(landing, "a.csv", 0, "b", [1, 2])
    _part(landing, "b.csv", 0, "c", [3])
    assert taken() == [1, 2, 3]
    _part(landing, "b.csv", 1, "c", [4, 4])
    assert taken() == [1, 2, 3, 4, 4]
    assert taken() == [1, 2, 3, 4, 4]


def test_landing_to_gold_takes_in_each_round(spark, tmp_path):
    """Made-up deliveries in two rounds, the first with two catalogues that disagree on a price."""
    landing, bronze, checkpoints = str(tmp_path / "landing"), str(tmp_path / "bronze"), str(tmp_path / "checkpoints")
    catalogue, people = "product_id,product_name,category,unit_price,brand", "customer_id,name,age,gender,marital_status,city,state"

    def land(feed, name, lines, at):
        _land(landing, feed, name, lines, folder=False)
        os.utime(os.path.join(landing, feed, name), (at, at))

    def star():
        rows = ingestion.landing_to_gold(spark, landing, bronze, checkpoints)
        return sorted((r.order_id, r.quantity, r.state, r.catalogue_price) for r in rows.collect())

    land("products", "z.csv", [catalogue, "1,Lamp,casa,10.0,Lux"], 1_767_300_000)
    land("products", "a.csv", [catalogue, "1,Lamp,casa,12.0,Lux"], 1_767_300_060)
    land("sales", "s1.csv", [HEADER, "1,7,1,1,10.0,10.0,2026-01-01 08:00:00", "2,7,1,1,10.0,10.0,2026-01-01 09:00:00"], 1_767_300_000)
    assert star() == [(1, 1, None, 12.0), (2, 1, None, 12.0)]
    land("customers", "c.csv", [people, "7,Ana,30,Feminino,Casado,Rio,RJ"], 1_767_400_000)
    land("sales", "s2.csv", [HEADER, "2,7,1,3,10.0,30.0,2026-01-01 09:00:00", "1,7,1,0,10.0,0.0,2026-01-01 08:00:00"], 1_767_400_000)
    second = star()
    assert second == [(1, 1, "RJ", 12.0), (2, 3, "RJ", 12.0)]
    assert star() == second


def test_withdrawn_delivery_restores_the_version_before(spark, tmp_path):
    """Made-up sales: the second delivery corrects order 1 and brings order 3."""
    landing, bronze = str(tmp_path / "landing"), str(tmp_path / "bronze")

    def take(name, lines):
        _land(landing, "sales", name, [HEADER, *lines], folder=False)
        ingestion.drain_into_bronze(spark, landing, "sales", f"{bronze}/sale_feed.parquet", str(tmp_path / "checkpoint"))

    take("s1.csv", ["1,7,1,1,10.0,10.0,2026-01-01 08:00:00", "2,7,1,1,10.0,10.0,2026-01-01 09:00:00"])
    take("s2.csv", ["1,7,1,5,10.0,50.0,2026-01-01 08:00:00", "3,7,1,1,10.0,10.0,2026-01-02 09:00:00"])
    changed = ingestion.withdraw_delivery(spark, bronze, "s2.csv").collect()
    assert sorted((r.order_id, r.action, r.quantity) for r in changed) == [(1, "restored", 1), (3, "removed", None)]
    assert ingestion.withdraw_delivery(spark, bronze, "s2.csv").count() == 0
    assert sorted(r.order_id for r in ingestion.bronze_rows(spark, f"{bronze}/sale_feed.parquet", "sales").collect()) == [1, 2]


def test_values_of_streamed_customers_and_products(spark, tmp_path):
    """Made-up deliveries with quoted commas, doubled quotes and values that do not parse."""
    landing = str(tmp_path / "landing")
    _land(landing, "customers", "c.csv", [
        "customer_id,name,age,gender,marital_status,city,state,birth_date,tax_id,email,exported_at",
        '9,"Silva, Ana",30,Feminino,Viúvo,Rio,RJ,1996-01-31,01234567890,a@b.test,2026-01-01 00:00:00',
        "x,Bo,old,,,,,31/01/1996,,,", "9,Bo"])
    _land(landing, "products", "p.csv", [
        "product_id,product_name,category,unit_price,brand", '1,"Lamp ""Sol"" – Lux",casa,10.50,Lux', '2,Vase,casa,"9,90",Lux'])
    customers = [tuple(r)[:10] for r in ingestion.stream_bronze(spark, landing, "customers").collect()]
    assert sorted(customers, key=str) == sorted([
        (9, "Silva, Ana", 30, "Feminino", "Viúvo", "Rio", "RJ", dt.date(1996, 1, 31), "01234567890", "a@b.test"),
        (None, "Bo") + (None,) * 8, (9, "Bo") + (None,) * 8], key=str)
    products = [tuple(r)[:4] + (r.source_file,) for r in ingestion.stream_bronze(spark, landing, "products").collect()]
    assert sorted(products) == [(1, 'Lamp "Sol" – Lux', "casa", 10.5, "p.csv"), (2, "Vase", "casa", None, "p.csv")]


def test_named_tables_keep_their_comment_and_brand(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(landing, "customers", "customers_20260101000000_000.csv", [
        "customer_id,name,age,gender,marital_status,city,state,birth_date,tax_id,email,exported_at",
        "9,Ana,30,Feminino,Casado,Rio,RJ,1996-01-01,12345678901,a@b.test,2026-01-01 00:00:00"])
    _land(landing, "products", "products_20260101.csv", [
        "product_id,product_name,category,unit_price,brand", "1,Lamp – Lux,iluminacao,10.50,Lux"])
    _land(landing, "sales", "sales_20260101_000_0.csv", [HEADER, "1,9,1,2,10.50,21.00,2026-01-01 10:00:00"])
    counts = {r.feed: r.data_rows for r in ingestion.ingest_named_bronze_tables(spark, landing, "named_test")
              .collect()}
    assert counts == {"customers": 1, "products": 1, "sales": 1}
    products = spark.table("named_test.bronze_products")
    assert products.columns == ["product_id", "product_name", "category", "unit_price", "brand"]
    assert products.first().brand == "Lux"
    assert "exported_at" not in spark.table("named_test.bronze_customers").columns
    comment = [r for r in spark.sql("DESCRIBE TABLE EXTENDED named_test.bronze_sales").collect()
               if r.col_name == "Comment"]
    assert comment and "Sales deliveries" in comment[0].data_type


def test_latest_delivery_is_text(spark, tmp_path):
    landing = str(tmp_path / "landing")
    header = "﻿customer_id,name,age,gender,marital_status,city,state,birth_date,tax_id,email,exported_at"
    _land(landing, "customers", "customers_20260101000000_000.csv", [header, "1,Old,1,,,,,,,,"])
    _land(landing, "customers", "customers_20260102000000_000.csv",
          [header + "\r", '2,"Silva, Ana",031,Feminino,Casado,Rio,RJ,1996-01-01,123,a@b.test,x\r', "3,Bo\r"])
    rows = ingestion.latest_customer_delivery(spark, landing)
    assert rows.columns[0] == "customer_id" and len(rows.columns) == 11
    got = {r.customer_id: r for r in rows.collect()}
    assert sorted(got) == ["2", "3"]
    assert got["2"].name == "Silva, Ana" and got["2"].age == "031" and got["2"].exported_at == "x"
    assert got["3"].age is None


def test_quarantine_reasons(spark):
    # Made-up landed lines of one sales file.
    lines = [
        (1, HEADER), (2, "1,2,3,4,5.5,6.5,2026-01-01 08:00:00\r"), (3, '1,2,3,4,5.5,"6,5",2026-01-01 08:00:00'),
        (4, "1,2,3,4,5.5"), (5, "1,2,3,4,5.5,6.5,2026-01-01 08:00:00,x"), (6, "1,2,3,4,5.5,6.5,02/01/2026 08:00:00"),
        (7, ""), (8, "1,,3,4,,6.5,"), (9, "1,2,3,99999999999,5.5,6.5,2026-01-01 08:00:00"),
        (10, "1,2,3,4,5.5,6.5,2026-02-30 08:00:00"), (11, "\r")]
    df = spark.createDataFrame([("sales_x.csv", "sales", n, text, dt.datetime(2026, 1, 2)) for n, text in lines],
                               "file_name string, feed string, line_no int, line string, landed_at timestamp_ntz")
    got = {r.line_no: r.reason for r in audits.quarantine_malformed_lines(df).collect()}
    assert got == {3: "bad_value", 4: "field_count", 5: "field_count", 6: "bad_value", 9: "bad_value",
                   10: "bad_value"}


def test_assign_ids_continue_after_largest(spark):
    # Made-up landed customer lines in two files.
    lines = [("c_b.csv", 1, "h", dt.datetime(2026, 1, 2)), ("c_b.csv", 2, "x", dt.datetime(2026, 1, 2)),
             ("c_a.csv", 1, "h", dt.datetime(2026, 1, 1)), ("c_a.csv", 2, "y", dt.datetime(2026, 1, 1)),
             ("c_a.csv", 3, "\r", dt.datetime(2026, 1, 1)), ("c_a.csv", 4, "z", dt.datetime(2026, 1, 1))]
    df = spark.createDataFrame([(f, "customers", n, t, at) for f, n, t, at in lines],
                               "file_name string, feed string, line_no int, line string, landed_at timestamp_ntz")
    existing = spark.createDataFrame([(5,), (41,), (None,)], "customer_id bigint")
    got = sorted((r.new_customer_id, r.file_name, r.line_no) for r in audits.assign_customer_ids(df, existing).collect())
    assert got == [(42, "c_a.csv", 2), (43, "c_a.csv", 4), (44, "c_b.csv", 2)]
