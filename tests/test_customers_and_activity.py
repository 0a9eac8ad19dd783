"""Customer histories, duplicate customers and activity reports on made-up rows, with results worked out by hand."""

import datetime as dt
import itertools
import random
from collections import Counter

from starforge.operators.links import linked_groups
from starforge.plans.customers import _similar_names, customer_versions, duplicate_customers_from, merge_customer_extract
from starforge.schemas import BRONZE
from starforge.session import work_dir
from starforge.streaming.sales import unique_sales, unique_sales_stream

DAY = dt.date


def test_history_is_the_same_for_any_split_and_order(spark):
    rows = [(1, "CX1", " Ada", "Low", "S", "F", DAY(2024, 1, 1)), (1, "CX1", "Ada", "Low", "s", "F", DAY(2024, 2, 1)),
            (1, "CX1", "Ada", "High", "M", "F", DAY(2024, 3, 1)), (1, "CX1", "Ada", "Zed", "M", "F", DAY(2024, 3, 1)),
            (1, "CX1", "Ada", None, "M", "F", None), (2, "CX2", None, None, None, None, None), (None, "CX3", "No", "Id", "M", "M", None)]
    want = [(1, 1, "CX1", "Ada", None, "MARRIED", "FEMALE", None, DAY(2023, 12, 31), False),
            (1, 2, "CX1", "Ada", "Low", "SINGLE", "FEMALE", DAY(2024, 1, 1), DAY(2024, 2, 29), False),
            (1, 3, "CX1", "Ada", "High", "MARRIED", "FEMALE", DAY(2024, 3, 1), None, True),
            (2, 1, "CX2", None, None, "N/A", "N/A", None, None, True)]
    for extracts in ([rows], [rows[3:], rows[:4], rows[3:]]):
        path = work_dir(spark, "history")
        for extract in extracts:
            merge_customer_extract(spark.createDataFrame(extract, BRONZE["crm_cust_info"]), path)
        held = spark.read.schema(BRONZE["crm_cust_info"]).parquet(path)
        count = held.count()
        merge_customer_extract(spark.createDataFrame(rows, BRONZE["crm_cust_info"]), path)
        held = spark.read.schema(BRONZE["crm_cust_info"]).parquet(path)
        assert held.count() == count
        assert [tuple(r) for r in customer_versions(held).orderBy("cst_id", "version").collect()] == want


def _distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_match_like_all_pairs(spark):
    draw = random.Random(5)
    people = [(i, f"CX{i}", "".join(draw.choice("abé") for _ in range(draw.randint(0, 6))),
               draw.choice([None, "", "low", "lów", "x" * 60])) for i in range(150)]
    customers = spark.createDataFrame(people, "cst_id long, cst_key string, cst_firstname string, cst_lastname string")
    born = [(f"cx{i} ", DAY(2000, 1, 1 + i % 7)) for i in range(150)] + [("CX3", DAY(2000, 1, 1)), ("CX4", None)]
    got = {r["cst_id"]: (r["group_id"], r["group_size"]) for r in duplicate_customers_from(
        customers, spark.createDataFrame(born, "cid string, bdate date")).collect()}
    days = {i: {i % 7} for i in range(150)}
    days[3].add(0)
    names = {i: f"{first} {last or ''}".upper() for i, _, first, last in people if first or last}
    group = {i: i for i in names}
    for a, b in itertools.combinations(names, 2):
        if days[a] & days[b] and _distance(names[a], names[b]) <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    sizes = Counter(group.values())
    assert got == {i: (g, sizes[g]) for i, g in group.items() if sizes[g] > 1}


def test_crowded_birth_dates_find_the_same_names_and_broadcast_no_remainders(spark):
    draw = random.Random(8)
    people = sorted({(DAY(2000, 1, 1 + i % 2), "".join(draw.choice("AB") for _ in range(draw.randint(3, 9)))) for i in range(120)})
    named = spark.createDataFrame([(day, name, i) for i, (day, name) in enumerate(people)], "bdate date, name string, first long")
    want = {frozenset((i, j)) for (i, a), (j, b) in itertools.combinations(enumerate(people), 2)
            if a[0] == b[0] and _distance(a[1], b[1]) <= 2}
    for crowd in (0, 1000):
        assert {frozenset(r) for r in _similar_names(named, crowd).collect()} == want
    plan = _similar_names(named, 0)._jdf.queryExecution().executedPlan().toString()
    assert any("SortMergeJoin" in line and "rest" in line for line in plan.splitlines())


def test_long_chains_form_one_group(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 99), (7, 7), (200, 200)]
    got = {tuple(r) for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(41)} | {(99, 99), (100, 99)}


def test_lines_repeated_after_a_restart_are_dropped(spark):
    line = ("SO1", "P1", 5, 20240101, 20240102, 20240103, 10, 1, None)
    base = work_dir(spark, "unique")
    for batch in ([line, line], [line, ("SO1 ", *line[1:])]):
        spark.createDataFrame(batch, BRONZE["crm_sales_details"]).write.mode("append").parquet(f"{base}/in")
        stream = spark.readStream.schema(BRONZE["crm_sales_details"]).parquet(f"{base}/in")
        unique_sales_stream(stream, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    assert sorted(r[0] for r in spark.read.parquet(f"{base}/out").collect()) == ["SO1", "SO1 "]


def test_unique_sales_stream_has_no_state(spark):
    base = work_dir(spark, "unique")
    spark.createDataFrame([("SO1", *[None] * 8)] * 2, BRONZE["crm_sales_details"]).write.parquet(f"{base}/in")
    stream = spark.readStream.schema(BRONZE["crm_sales_details"]).parquet(f"{base}/in")
    query = unique_sales_stream(stream, f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"] and unique_sales(spark, f"{base}/out").count() == 1
