"""Operators on small rows built here, checked against brute-force answers."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.operators import (derive_end_date, latest_per_key, missing_keys, surrogate_key)


def test_latest_per_key_prefers_dated_rows_and_breaks_ties(spark):
    rows = [(1, "a", dt.date(2020, 1, 1)), (1, "b", dt.date(2020, 2, 1)), (1, "c", None),
            (2, "z", None), (2, "y", None), (3, "q", dt.date(2021, 1, 1)), (3, "p", dt.date(2021, 1, 1)),
            (3, "p", dt.date(2021, 1, 1))]
    df = spark.createDataFrame(rows, "k int, v string, d date")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "d").collect())
    assert got == [(1, "b", dt.date(2020, 2, 1)), (2, "y", None), (3, "p", dt.date(2021, 1, 1))]


def test_latest_per_key_handles_a_dominant_key(spark):
    """One key holding most rows still gives exactly one row for it."""
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 8, F.lit(0)).otherwise(F.col("id")).alias("k"),
        F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 500).cast("int")).alias("d"),
        F.col("id").alias("v"))
    out = latest_per_key(df, ["k"], "d")
    assert out.count() == df.select("k").distinct().count()
    hot = out.where("k = 0").collect()[0]
    assert hot["d"] == df.where("k = 0").agg(F.max("d")).collect()[0][0]


def test_derive_end_date(spark):
    rows = [("AA-BB-X1", dt.datetime(2019, 3, 1), 1), ("aa-bb-x1 ", dt.datetime(2020, 3, 1), 2),
            ("CC-DD-X2", dt.datetime(2020, 1, 1), 3)]
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, id int")
    got = sorted((r["id"], r["__end"]) for r in derive_end_date(df, "k", "s", ["id"]).collect())
    assert got == [(1, dt.date(2020, 2, 29)), (2, None), (3, None)]


def test_derive_end_date_equals_a_plain_window(spark):
    """Equal starts, exact repeats, NULL keys and starts, and one key with most versions."""
    df = spark.range(0, 600).select(
        F.when(F.col("id") % 5 == 0, F.lit(None)).when(F.col("id") % 5 == 1, F.concat(F.lit("k"), F.col("id") % 7))
         .otherwise(F.lit("Hot ")).alias("k"),
        F.when(F.col("id") % 11 > 0, F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") * 37 % 101).cast("int"))).alias("s"),
        (F.col("id") % 3).alias("a"), (F.col("id") % 2).alias("b"))
    df = df.unionByName(df.where("a = 1"))
    order = Window.partitionBy(F.upper(F.rtrim("k"))).orderBy(*[F.col(c).asc_nulls_first() for c in ("s", "a", "b", "k")])
    want = df.withColumn("__end", F.date_sub(F.lead("s").over(order), 1))
    text = lambda frame: sorted(str(tuple(r)) for r in frame.collect())
    assert text(derive_end_date(df, "k", "s", ["a"])) == text(want)


def test_ordered_steps_compute_their_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(rows):
        for row in rows:
            seen.add(1)
            yield row

    df = spark.createDataFrame(spark.range(0, 1000, 1, 4).rdd.mapPartitions(count), "id long")
    assert surrogate_key(df, [F.col("id").desc()], "sk", num_partitions=5).count() == 1000
    assert seen.value == 1000 and not df.is_cached


def test_surrogate_key_is_dense_and_matches_a_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("a"),
                                     (F.col("id") % 3).alias("b"))
    df = df.unionByName(df.limit(10))  # exact repeats
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    keyed = surrogate_key(df, order, "sk", num_partitions=7)
    assert sorted(r[0] for r in keyed.select("sk").collect()) == list(range(1, df.count() + 1))
    expected = df.select("a", "b", F.row_number().over(Window.orderBy(*order)).alias("rn"))
    mismatch = (keyed.groupBy("a", "b").agg(F.min("sk").alias("lo"), F.max("sk").alias("hi"))
                .join(expected.groupBy("a", "b").agg(F.min("rn").alias("lo2"), F.max("rn").alias("hi2")), ["a", "b"])
                .where("lo != lo2 or hi != hi2"))
    assert mismatch.count() == 0


def test_missing_keys_follows_not_in(spark):
    child = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    p1 = spark.createDataFrame([("a",)], "k string")
    p2 = spark.createDataFrame([("a",), (None,)], "k string")
    p3 = spark.createDataFrame([], "k string")
    values = lambda df: sorted(r[0] for r in df.collect())
    assert values(missing_keys(child, "k", p1, "k")) == ["b"]
    assert values(missing_keys(child, "k", p2, "k")) == []
    assert values(missing_keys(child, "k", p3, "k")) == ["a", "b"]
    assert sorted(missing_keys(child, "k", p1, "k", null_aware=False).collect(),
                  key=lambda r: str(r[0])) [0][0] in ("b", None)


def test_next_in_order_matches_window_lead_on_a_dominant_key(spark):
    """A key holding most rows spans several range partitions; the result
    equals the plain window lead."""
    from starforge.operators.windows import next_in_order
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 4 == 0, F.concat(F.lit("k"), (F.col("id") % 13).cast("string")))
         .otherwise(F.lit("hot")).alias("k"),
        (F.col("id") * 37 % 1009).alias("t"), F.col("id").alias("id"))
    df = df.unionByName(df.where("id < 5"))  # exact repeats
    got = next_in_order(df, F.col("k"), ["t", "id"], "t", "nxt", num_partitions=9)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), F.col("id").asc_nulls_first())
    want = df.withColumn("nxt", F.lead("t").over(w))
    key = ["k", "t", "id", "nxt"]
    assert sorted(map(tuple, got.select(key).collect())) == sorted(map(tuple, want.select(key).collect()))


def test_surrogate_key_on_imbalanced_input(spark):
    """Very uneven input partitions make Spark re-sample range bounds; keys
    must still be exactly 1..N in order."""
    big = spark.range(0, 30000, 1, 1).select((F.col("id") % 7).alias("a"), F.col("id").alias("b"))
    small = spark.range(0, 40, 1, 4).select((F.col("id") % 7).alias("a"), (F.col("id") + 30000).alias("b"))
    df = big.unionByName(small)
    keyed = surrogate_key(df, [F.col("a").asc(), F.col("b").asc()], "sk", num_partitions=11)
    rows = keyed.orderBy("sk").collect()
    assert [r["sk"] for r in rows] == list(range(1, df.count() + 1))
    assert [(r["a"], r["b"]) for r in rows] == sorted((r["a"], r["b"]) for r in df.collect())


def test_basket_pairs_with_large_orders_equals_brute_force(spark):
    """Orders cut into several chunks give the same pair counts as enumerating
    every pair."""
    from starforge.plans.reports import basket_pairs_from
    # Made-up order lines: many small orders plus three and then four huge ones.
    rows = []
    for o in range(300):
        for p in range(o % 5 + 1):
            rows.append((f"SO{o}", f"P{(o + 3 * p) % 17}"))
    for big in range(4):
        for p in range(40 + big):
            rows.append((f"BIG{big}", f"P{p}"))
    rows.append((" so1 ", "p1 "))  # same order and product after folding
    sales = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string")
    f = lambda c: F.upper(F.rtrim(c))
    items = sales.select(f("sls_ord_num").alias("o"), f("sls_prd_key").alias("p")).distinct()
    brute = (items.alias("x").join(items.alias("y"), "o").where("x.p < y.p")
             .groupBy(F.col("x.p").alias("product_a"), F.col("y.p").alias("product_b"))
             .count().where("count >= 3"))
    want = sorted(map(tuple, brute.collect()))
    for chunk in (3, 8, 100):
        got = sorted(map(tuple, basket_pairs_from(sales, chunk_products=chunk).collect()))
        assert got == want, chunk


def test_next_value_may_be_null_inside_and_between_partitions(spark):
    from starforge.operators.windows import next_in_order
    df = spark.range(0, 4000).select(
        (F.col("id") % 3).alias("k"), F.col("id").alias("t"),
        F.when(F.col("id") % 4 > 0, F.col("id")).alias("v"))
    got = next_in_order(df, F.col("k"), ["t"], "v", "n", num_partitions=9)
    want = df.withColumn("n", F.lead("v").over(Window.partitionBy("k").orderBy("t")))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_previous_and_position_match_windows_on_a_dominant_key(spark):
    from starforge.operators.windows import next_in_order, position_in_order
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 5 == 0, F.concat(F.lit("k"), (F.col("id") % 7).cast("string")))
         .when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.lit("hot")).alias("k"),
        F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise(F.col("id") * 37 % 1009).alias("t"),
        F.col("id").alias("id"))
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), F.col("id").asc_nulls_first())
    want = df.select("k", "t", "id", F.lag("t").over(w).alias("prev"), F.row_number().over(w).alias("pos"))
    got = next_in_order(df, F.col("k"), ["t", "id"], "t", "prev", num_partitions=9, reverse=True)
    got = position_in_order(got, F.col("k"), ["t", "id"], "pos", num_partitions=9)
    cols = ["k", "t", "id", "prev", "pos"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == \
        sorted(map(tuple, want.select(cols).collect()), key=repr)
