"""How customers shop: visits, products bought together, how long customers stay, buyers of a period, and the sales cube.

Every plan reduces the sales before rows of one customer or product meet: one account may hold a large share of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from saleshouse.functions.columns import cents, date_literal
from saleshouse.operators.joins import join_dimension


def customer_visits(fact: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits: a customer's sales with less than ``gap_minutes`` between one and the next.

    Sales are first joined into parts of visits within a day; one shuffle by customer and day serves all steps of that.
    Only on days with a sale near midnight can a part go on in another day's, so only those days meet by customer.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    sales = (fact.where("customer_id IS NOT NULL AND sold_at IS NOT NULL")
             .select("customer_id", F.to_date("sold_at").alias("day"), "sold_at", "product_id", "amount").repartition("customer_id", "day"))
    in_day = Window.partitionBy("customer_id", "day").orderBy("sold_at")
    starts = F.coalesce(F.col("sold_at") >= F.lag("sold_at").over(in_day) + gap, F.lit(True))
    midnight, whole_day = F.col("day").cast("timestamp_ntz"), Window.partitionBy("customer_id", "day")
    near_midnight = ((F.min("sold_at").over(whole_day) < midnight + gap)
                     | (F.max("sold_at").over(whole_day) + gap > midnight + F.make_dt_interval(days=F.lit(1))))
    parts = (sales.withColumn("start", F.when(starts, F.col("sold_at"))).withColumn("part", F.max("start").over(in_day))
             .withColumn("near_midnight", near_midnight).groupBy("customer_id", "day", "near_midnight", "part", "product_id")
             .agg(F.max("sold_at").alias("last"), F.count("*").alias("sales"), F.sum(cents("amount")).alias("cents")))
    totals = [F.max("last").alias("ended_at"), F.sum("sales").alias("sales"), F.sum("cents").cast("double").alias("revenue")]
    columns = ["customer_id", "started_at", "ended_at", "sales", "products", "revenue"]
    within = (parts.where("NOT near_midnight").groupBy("customer_id", "day", F.col("part").alias("started_at"))
              .agg(*totals, F.count("product_id").alias("products")))
    edges = parts.where("near_midnight")
    in_life = Window.partitionBy("customer_id").orderBy("part")
    begins = F.coalesce(F.col("part") >= F.lag("last").over(in_life) + gap, F.lit(True))
    visits = (edges.groupBy("customer_id", "day", "part").agg(F.max("last").alias("last")).withColumn("start", F.when(begins, F.col("part")))
              .select("customer_id", "part", F.max("start").over(in_life).alias("started_at")))
    across = edges.join(visits, ["customer_id", "part"]).groupBy("customer_id", "started_at").agg(*totals, F.count_distinct("product_id").alias("products"))
    return within.select(*columns).unionByName(across.select(*columns))


# A customer with more different products than this on one day is a bulk buyer: pairs grow with the square of a basket.
BULK_BASKET = 1_000


def products_bought_together(fact: DataFrame, least_customers: int = 3, bulk_basket: int = BULK_BASKET) -> DataFrame:
    """Sets of two or more products that at least ``least_customers`` customers each bought on one day.

    Sets grow by one product at a time. A set can only be frequent if its subsets are, so a longer one is built only from
    two frequent sets in the same basket that differ in their last product. Customers are counted once per set, however many days or units they bought.
    One row per set and product in it, with the set's other products and how often their buyers took this one too.

    The largest bulk buyers, fewer than ``least_customers``, build no sets: too few to make one frequent alone, they are
    only looked up for the sets that other customers bought.
    """
    bought = (fact.where("customer_id IS NOT NULL AND product_id IS NOT NULL AND sold_at IS NOT NULL")
              .select("customer_id", F.to_date("sold_at").alias("day"), "product_id"))
    singles = (bought.select("product_id", "customer_id").distinct().groupBy("product_id").agg(F.count("*").alias("customers"))
               .where(F.col("customers") >= least_customers).checkpoint())
    # One shuffle by basket serves the distinct and the window. Most baskets hold one product and end here.
    baskets = (join_dimension(bought, singles.select("product_id"), "product_id").repartition("customer_id", "day").distinct()
               .withColumn("size", F.count("*").over(Window.partitionBy("customer_id", "day"))).where("size > 1").checkpoint())
    bulk = [r[0] for r in baskets.where(F.col("size") > bulk_basket).groupBy("customer_id").agg(F.sum("size").alias("pairs"))
            .orderBy(F.desc("pairs"), "customer_id").limit(least_customers - 1).collect()]
    is_bulk = F.col("customer_id").isin(bulk)
    # A bulk buyer's basket is a number: the buyer's in the upper half, the day's in the lower.
    buyer = F.array_position(F.array(*map(F.lit, bulk)).cast("array<bigint>"), F.col("customer_id"))
    in_bulk = (baskets.where(is_bulk).groupBy("product_id")
               .agg(F.collect_list(F.shiftleft(buyer, 32) + F.unix_date("day")).alias("also_in")).checkpoint())
    nowhere = F.array().cast("array<bigint>")
    counts = level = (singles.join(in_bulk, "product_id", "left")
                      .select(F.array("product_id").alias("products"), "customers", F.coalesce("also_in", nowhere).alias("in_bulk")).checkpoint())
    held = baskets.where(~is_bulk).select("customer_id", "day", F.array("product_id").alias("products"))
    while not level.isEmpty():
        a, b = held.alias("a"), held.alias("b")
        same_start = F.slice("a.products", 1, F.size("a.products") - 1) == F.slice("b.products", 1, F.size("b.products") - 1)
        longer = (a.join(b, (F.col("a.customer_id") == F.col("b.customer_id")) & (F.col("a.day") == F.col("b.day")) & same_start)
                  .where(F.element_at("a.products", -1) < F.element_at("b.products", -1))
                  .select("a.customer_id", "a.day", F.concat("a.products", F.slice("b.products", -1, 1)).alias("products")))
        others = (longer.select("products", "customer_id").distinct().groupBy("products").agg(F.count("*").alias("others"))
                  .where(F.col("others") >= least_customers - len(bulk)))
        start = level.select(F.col("products").alias("start"), "in_bulk")
        common = F.array_intersect("in_bulk", F.coalesce("also_in", nowhere))
        buyers = F.size(F.array_distinct(F.transform("in_bulk", lambda basket: F.shiftright(basket, 32))))
        level = (others.withColumns({"start": F.slice("products", 1, F.size("products") - 1), "product_id": F.element_at("products", -1)})
                 .join(start, "start").join(in_bulk, "product_id", "left").withColumn("in_bulk", common)
                 .select("products", (F.col("others") + buyers).alias("customers"), "in_bulk")
                 .where(F.col("customers") >= least_customers).checkpoint())
        held = longer.join(level.select("products"), "products", "left_semi").checkpoint()
        counts = counts.unionByName(level)
    rows = (counts.where(F.size("products") > 1).withColumn("product_id", F.explode("products"))
            .withColumn("bought_with", F.array_remove("products", F.col("product_id"))))
    support = counts.select(F.col("products").alias("bought_with"), F.col("customers").alias("buyers"))
    return rows.join(support, "bought_with").select("bought_with", "product_id", "customers", (F.col("customers") / F.col("buyers")).alias("confidence"))


def customer_lifetime(fact: DataFrame, as_of, idle_days: int = 90) -> DataFrame:
    """How many customers still buy so many days after their first purchase (a Kaplan-Meier estimate).

    Customers whose last purchase is over ``idle_days`` before ``as_of`` have left after their tenure, the days
    between first and last purchase. All others are known to have stayed that long, no more.
    """
    day = F.to_date("sold_at")
    tenures = (fact.where(F.col("customer_id").isNotNull() & (day <= date_literal(as_of)))
               .groupBy("customer_id").agg(F.min(day).alias("first"), F.max(day).alias("last"))
               .groupBy(F.datediff("last", "first").alias("days"))
               .agg(F.count("*").alias("customers"), F.count_if(F.datediff(date_literal(as_of), "last") > idle_days).alias("lost")))
    # From here on there is one row per tenure, so a window over all of them is small.
    longest_first = Window.orderBy(F.desc("days"))
    at_risk = tenures.withColumn("at_risk", F.sum("customers").over(longest_first)).where("lost > 0")
    left = 1 - F.col("lost") / F.col("at_risk")
    return at_risk.select("days", "at_risk", "lost", F.product(left).over(Window.orderBy("days")).alias("staying"))


def buyer_sketches(fact: DataFrame) -> DataFrame:
    """A summary of each day's buyers (HyperLogLog, at most 8 KB) that can be merged with others."""
    return (fact.where("customer_id IS NOT NULL AND sold_at IS NOT NULL").groupBy(F.to_date("sold_at").alias("sale_date"))
            .agg(F.hll_sketch_agg("customer_id", 13).alias("buyers")))


def buyers_in_period(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Different buyers in the ``days`` days up to each date, from :func:`buyer_sketches` alone.

    The error is about 1 %. There is one small row per date, so one window over all dates is no burden.
    """
    dates = sketches.agg(F.min("sale_date").alias("a"), F.max("sale_date").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("sale_date"))
    period = Window.orderBy("sale_date").rowsBetween(1 - days, 0)
    merged = dates.join(sketches, "sale_date", "left").withColumn("merged", F.hll_union_agg("buyers").over(period))
    return merged.select(F.col("sale_date").alias("period_end"), F.coalesce(F.hll_sketch_estimate("merged"), F.lit(0)).cast("long").alias("buyers"))


def sales_cube(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales by month, customer state and product category with all subtotals.

    ``customers`` has conformed states. A column that a row sums over is null and has its flag set; null with the flag
    unset is a value of its own.

    A customer counts once per group, but may buy in several months and categories. So of each customer's rows, the first
    in a month, in a category and of all are marked. As everybody has one state, marks can be added up like sales, and the
    cube is built from one row per month, state and category.
    """
    states = customers.where("customer_id IS NOT NULL").select("customer_id", "state")
    categories = products.where("product_id IS NOT NULL").select(
        "product_id", F.lower(F.regexp_replace("category", r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$", "")).alias("category"))
    sales = fact.select(F.substring(F.col("sold_at").cast("string"), 1, 7).alias("sale_month"), "customer_id", "product_id", "quantity",
                        cents("amount").alias("cents"))
    # However much a customer buys, from here on there is one row per month and category.
    per_customer = (join_dimension(sales, categories, "product_id", "left").groupBy("customer_id", "sale_month", "category")
                    .agg(F.count("*").alias("sales"), F.sum("quantity").alias("units"), F.sum("cents").alias("cents"))
                    .repartition("customer_id").join(states, "customer_id", "left"))
    dims, totals = ["sale_month", "state", "category"], ["sales", "units", "cents"]
    buyers = {"in_both": ["sale_month", "category"], "in_month": ["sale_month"], "in_category": ["category"], "in_all": []}
    first = {name: F.row_number().over(Window.partitionBy("customer_id", *by).orderBy("sale_month", "category")) == 1 for name, by in buyers.items()}
    groups = (per_customer.select(*dims, *totals, *[(mark & F.col("customer_id").isNotNull()).alias(name) for name, mark in first.items()])
              .groupBy(*dims).agg(*[F.sum(c).alias(c) for c in totals], *[F.count_if(name).alias(name) for name in buyers]))
    every_month, every_category = F.grouping("sale_month") == 1, F.grouping("category") == 1
    customers_once = (F.when(every_month & every_category, F.sum("in_all")).when(every_month, F.sum("in_category"))
                      .when(every_category, F.sum("in_month")).otherwise(F.sum("in_both")))
    return groups.cube(*dims).agg(
        *[(F.grouping(d) == 1).alias(flag) for d, flag in zip(dims, ("all_months", "all_states", "all_categories"), strict=True)],
        F.sum("sales").alias("sales"), customers_once.alias("customers"), F.sum("units").alias("units"), F.sum("cents").cast("double").alias("revenue"))
