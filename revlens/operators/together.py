"""Products that share customers.

Most customers review few products, so the pairs of products that they share can
be listed and counted. For a very active customer that list would grow with the
square of their products. Such customers are counted by groups of products instead:
products with the same very active customers form a group, so pairs of groups are
counted, and each group is represented by its first few products. No customer
and no pair is left out.

A short list of rows can make very many pairs. Tasks are therefore dealt by the
pairs that they will make, not by the rows that they read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from revlens.session import storage_root

PAIRS_PER_TASK = 1_000_000


def _similarity(shared: Column, n: Column, other_n: Column) -> Column:
    """Shared customers among those of either product."""
    return shared / (n + other_n - shared)


def _first(df: DataFrame, k: int, by: list[str], *order: Column) -> DataFrame:
    """The first ``k`` rows of each group, with their ``rank`` from 1."""
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= k)


def _tasks(pairs: int | None) -> int:
    return 1 + (pairs or 0) // PAIRS_PER_TASK


def shared_by_groups(held: DataFrame) -> DataFrame:
    """For each two groups, and each with itself, the number of customers that have both, as ``busy_shared``.

    ``held`` has each ``customer_id`` and ``group`` once. Each pair is counted once, with the lower group first.
    A customer with more pairs than a task should hold has them dealt to several, by their first group.
    """
    pairs = F.count("*") * F.count("*")
    sizes = held.groupBy("customer_id").agg(pairs.alias("pairs"), F.ceil(pairs / PAIRS_PER_TASK).alias("parts")).checkpoint()
    tasks = _tasks(sizes.agg(F.sum("pairs")).first()[0])
    dealt = held.join(sizes, "customer_id")
    first = dealt.select("customer_id", "group", F.pmod(F.xxhash64("group"), "parts").alias("part"))
    second = dealt.select("customer_id", F.col("group").alias("other_group"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    first, second = (side.repartition(tasks, "customer_id", "part") for side in (first, second))
    return (first.join(second, ["customer_id", "part"]).where("group <= other_group")
            .groupBy("group", "other_group").agg(F.count("*").alias("busy_shared")))


def products_together(bought: DataFrame, k: int = 10, least: int = 2, active: int = 100) -> DataFrame:
    """For each ``product_id`` the ``k`` others with the most similar customers, of those with ``least`` or more in common.

    ``bought`` has ``customer_id`` and ``product_id``; repeats count once and missing ones not at all.
    Ties go by shared customers, then by id. ``active`` is the number of products from which on
    a customer is counted by groups of products; it changes the cost, not the result.
    """
    storage_root(bought.sparkSession)
    bought = bought.select("customer_id", "product_id").dropna().distinct().checkpoint()
    ordinary = Observation()
    busy = (bought.groupBy("customer_id").agg(F.count("*").alias("n"))
            .observe(ordinary, F.sum(F.when(F.col("n") <= active, F.col("n") * F.col("n"))).alias("pairs"))
            .where(F.col("n") > active).select("customer_id").checkpoint())
    by_busy = bought.join(busy, "customer_id", "left_semi").checkpoint()

    # A group is known by a digest of its very active customers.
    digest, known_by = F.xxhash64("customer_id"), ["busy", "sum", "xor"]
    marks = by_busy.groupBy("product_id").agg(F.count("*").alias("busy"), F.sum(digest.cast("decimal(38,0)")).alias("sum"),
                                              F.bit_xor(digest).alias("xor"))
    groups = marks.select(*known_by).distinct().withColumn("group", F.monotonically_increasing_id()).checkpoint()
    # Numbers stand for products until the end. They are in the order of the ids, and odd for products with a group.
    number = F.monotonically_increasing_id() * 2 + F.col("group").isNotNull().cast("long")
    named = (bought.groupBy("product_id").agg(F.count("*").alias("n")).join(marks.join(groups, known_by), "product_id", "left")
             .select("product_id", "n", "group").orderBy("product_id").withColumn("number", number).checkpoint())
    products = named.drop("product_id")
    grouped = products.where("group IS NOT NULL")
    shared = shared_by_groups(by_busy.join(named, "product_id").select("customer_id", "group").distinct().checkpoint()).checkpoint()

    # Pairs with an ordinary customer in common: exact figures. Each pair is counted once, for both of its products,
    # and most end here: with too few such customers, only very active ones that both products have can add to them.
    baskets = (bought.join(busy, "customer_id", "left_anti").join(named.select("product_id", "number"), "product_id")
               .repartition(_tasks(ordinary.get["pairs"]), "customer_id")
               .groupBy("customer_id").agg(F.collect_list("number").alias("basket")).where(F.size("basket") > 1))
    pairs = (baskets.select("basket", F.explode("basket").alias("number"))
             .select("number", F.explode("basket").alias("other_number")).where("number < other_number")
             .groupBy("number", "other_number").agg(F.count("*").alias("shared"))
             .where((F.col("shared") >= least) | ((F.col("number") % 2 == 1) & (F.col("other_number") % 2 == 1))))
    others = products.select(*(F.col(c).alias(f"other_{c}") for c in products.columns))
    # The lower group comes first here too; without a group on either side one of the two stays empty and nothing matches.
    in_order = F.col("group") <= F.col("other_group")
    counted = (pairs.join(products, "number").join(others, "other_number")
               .withColumns({"group": F.when(in_order, F.col("group")).otherwise(F.col("other_group")),
                             "other_group": F.when(in_order, F.col("other_group")).otherwise(F.col("group"))})
               .join(shared, ["group", "other_group"], "left")
               .withColumn("shared", F.col("shared") + F.coalesce("busy_shared", F.lit(0))).where(F.col("shared") >= least))
    similarity = _similarity(F.col("shared"), F.col("n"), F.col("other_n")).alias("similarity")
    order = F.col("similarity").desc(), F.col("shared").desc(), F.col("other_number")
    exact = _first(counted.select("shared", similarity, F.inline(F.array(
        F.struct("number", "other_number"), F.struct(F.col("other_number").alias("number"), F.col("number").alias("other_number"))))),
                   k, ["number"], *order)

    # Pairs through very active customers alone. One of them that also has an ordinary customer in common
    # is rated too low here, never too high, so the best of these and of the exact ones hold the best of all.
    # One more than k, since a product may find itself among them. Of two products in a group, the one with
    # fewer customers is more similar to any third.
    shown = _first(grouped, k + 1, ["group"], F.col("n"), F.col("number")).select(
        F.col("number").alias("other_number"), F.col("n").alias("other_n"), F.col("group").alias("other_group"))
    enough = shared.where(F.col("busy_shared") >= least).withColumnRenamed("busy_shared", "shared")
    either = enough.union(enough.where("group <> other_group").select("other_group", "group", "shared"))
    best = _first(grouped.select("group", "n").distinct().join(either, "group").join(shown, "other_group").select(
        "group", "n", "other_number", "shared", similarity), k + 1, ["group", "n"], *order)
    through_busy = grouped.join(best, ["group", "n"]).where("number <> other_number")

    columns = ["number", "other_number", "shared", "similarity"]
    found = exact.select(*columns).union(through_busy.select(*columns)).groupBy("number", "other_number").agg(
        F.max("shared").alias("shared"), F.max("similarity").alias("similarity"))
    names = named.select("number", "product_id")
    other_names = named.select(F.col("number").alias("other_number"), F.col("product_id").alias("other_product_id"))
    return _first(found, k, ["number"], *order).join(names, "number").join(other_names, "other_number").select(
        "product_id", "rank", "other_product_id", "shared", "similarity")
