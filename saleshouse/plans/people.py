"""People registered under several customer ids: links by tax number, or by e-mail or birth date and a similar name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from saleshouse.operators.components import smallest_reachable
from saleshouse.plans.warehouse import plain_text

#: Most characters inserted, deleted or replaced between two spellings of a name.
EDITS = 2


def _segment(length: Column, number: int) -> tuple[Column, Column]:
    """Start (from 1) and length of one of the ``EDITS`` + 1 segments of a text with ``length`` characters."""
    cut = lambda n: F.floor(length * n / (EDITS + 1)).cast("int")
    return cut(number) + 1, cut(number + 1) - cut(number)


def _pieces(name: Column) -> Column:
    """A name's own segments, by which others find it."""
    size = F.length(name)
    return F.array(*[F.struct(size.alias("size"), F.lit(i).alias("number"), F.substring(name, *_segment(size, i)).alias("piece"))
                     for i in range(EDITS + 1)])


def _probes(name: Column) -> Column:
    """What to look for to find every name that is at most ``EDITS`` edits away.

    So few edits leave one of that name's segments whole. The first segment up to whose end there are no more edits than
    segments before it is such a one: as many edits as its number lie before it, and at most the others behind it. Both
    bound the places by which it has moved.
    """
    found = []
    for shorter in range(-EDITS, EDITS + 1):
        size = F.length(name) - shorter
        for number in range(EDITS + 1):
            start, length = _segment(size, number)
            behind = EDITS - number
            found += [F.when((size > 0) & (start + shift > 0), F.struct(size.alias("size"), F.lit(number).alias("number"),
                                                                      F.substring(name, start + shift, length).alias("piece")))
                      for shift in range(max(-number, shorter - behind), min(number, shorter + behind) + 1)]
    return F.array_distinct(F.array_compact(F.array(*found)))


def link_customers(customers: DataFrame) -> DataFrame:
    """(customer_id, person_id) for conformed customers, person_id being the smallest id linked to a customer.

    Customers with the same tax number are one person. If one of two has none, they are if they share e-mail or birth date
    and their names differ in at most two characters, not counting case, accents and runs of blanks. A tax number has
    eleven digits, not all the same.

    A birth date may be shared by very many customers. So its customers are first grouped by name, and names find similar
    ones by their segments. A customer without a tax number is linked with everyone of the same or a similar name,
    so if either of two groups holds one, all in both are one person; no pairs of customers are built. Only the groups
    that hold one look for others, since most customers have a tax number.
    """
    tax = F.when(F.col("tax_id").rlike("^[0-9]{11}$") & ~F.col("tax_id").rlike(r"^(.)\1*$"), F.col("tax_id"))
    name = F.trim(F.regexp_replace(plain_text(F.col("name")), r"(?U)[\s\p{Z}]+", " "))
    people = (customers.where("customer_id IS NOT NULL")
              .select("customer_id", tax.alias("tax"), name.alias("name"), "email", F.col("birth_date").cast("string").alias("birth_date"))
              .checkpoint())
    by_tax = people.where("tax IS NOT NULL").groupBy("tax").agg(F.min("customer_id").alias("b"))
    links = people.join(by_tax, "tax").select(F.col("customer_id").alias("a"), "b")

    shared = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("email", "birth_date")])
    members = (people.where("name <> ''").select("customer_id", "name", F.col("tax").isNull().alias("open"), F.explode(shared).alias("shared"))
               .where("shared.value <> ''"))
    groups = members.groupBy("shared", "name").agg(F.min("customer_id").alias("first"), F.max("open").alias("open"))
    some_open = groups.where("open").select("shared").distinct()
    groups = groups.join(some_open, "shared").checkpoint()
    own = groups.select("*", F.explode(_pieces(F.col("name"))).alias("key")).alias("a")
    looking = groups.where("open").select("*", F.explode(_probes(F.col("name"))).alias("key")).alias("b")
    similar = (own.join(looking, (F.col("a.shared") == F.col("b.shared")) & (F.col("a.key") == F.col("b.key")))
               .where(F.levenshtein("a.name", "b.name", EDITS) >= 0)
               .select("a.shared", F.col("a.name").alias("one"), F.col("b.name").alias("two"), F.col("a.first").alias("a"), F.col("b.first").alias("b"))
               .distinct().checkpoint())
    joined = similar.select("shared", F.explode(F.array(F.struct(F.col("one").alias("name"), F.col("a").alias("first")),
                                                        F.struct(F.col("two").alias("name"), F.col("b").alias("first")))).alias("g")).distinct()
    inside = (members.join(joined.select("shared", "g.*"), ["shared", "name"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b")))
    least = smallest_reachable(links.union(similar.select("a", "b")).union(inside))
    return (people.select("customer_id").join(least.withColumnRenamed("node", "customer_id"), "customer_id", "left")
            .select("customer_id", F.coalesce("least", "customer_id").alias("person_id")))
