"""Checks see the violations planted in small made-up tables, and pass clean ones."""

import datetime as dt

from starforge.plans import quality
from starforge.schemas import BRONZE, struct


def _df(spark, name, rows):
    return spark.createDataFrame(rows, struct(BRONZE[name]))


def test_customer_keys_and_whitespace(spark):
    # Made-up customer records: a repeated id, two without id, padded names.
    rows = [(1, "CX1", "Ann", "Lee", "M", "F", None), (1, "CX1", " Ann", "Lee", "M", "F", None),
            (None, "CX2", "Bo", "Ng ", "S", "M", None), (None, "CX3", "Cy", "Ox", "s", "m", None),
            (2, "CX4", "Di\t", "Li", "M", "F", None)]
    cust = _df(spark, "crm_cust_info", rows)
    keys = sorted(map(tuple, quality.customer_keys(cust).collect()), key=str)
    assert keys == sorted([(1, 2), (None, 2)], key=str)
    empty = {n: _df(spark, n, []) for n in quality.WHITESPACE_COLUMNS}
    empty["crm_cust_info"] = cust
    padded = {(r["column_name"], r["value"], r["row_count"]) for r in quality.whitespace(empty).collect()}
    assert padded == {("cst_firstname", " Ann", 1), ("cst_lastname", "Ng ", 1)}


def test_int_dates_flag_shape_not_calendar(spark):
    # Made-up order lines: zero, too short, out of range; Feb 30 passes this check.
    rows = [("SO1", "P1", 1, 0, 20230230, 19991231, 1, 1, 1),
            ("SO2", "P2", 1, 5489, 20260101, 20260102, 1, 1, 1)]
    got = sorted(map(tuple, quality.int_dates(_df(spark, "crm_sales_details", rows)).collect()), key=str)
    assert got == sorted([("sls_order_dt", None), ("sls_due_dt", 19991231),
                          ("sls_order_dt", 5489), ("sls_due_dt", 20260102)], key=str)


def test_birth_dates_and_blanks(spark):
    demo = _df(spark, "erp_cust_az12", [("A", dt.date(1900, 1, 1), "M"), ("B", dt.date(1900, 1, 1), "F"),
                                       ("C", dt.date(2030, 1, 1), "F"), ("D", None, "M"),
                                       ("E", dt.date(1980, 1, 1), "M")])
    assert sorted(r[0] for r in quality.birth_dates(demo).collect()) == [dt.date(1900, 1, 1), dt.date(2030, 1, 1)]
    cats = _df(spark, "erp_px_cat_g1v2", [("A_B", "Bikes", "  ", "Yes"), ("A_C", None, "X", "No"),
                                          ("A_D", "Bikes", "Y", "")])
    got = sorted(map(tuple, quality.category_blanks(cats).collect()), key=str)
    assert got == sorted([("subbcat", "  "), ("cat", None), ("maintenance", "")], key=str)


def test_location_reference_not_in(spark):
    loc = spark.createDataFrame([("CX1",), ("cx2 ",), ("ZZ9",), (None,)], "cid string")
    cust = spark.createDataFrame([("CX1",), ("CX2",)], "cst_key string")
    assert [r[0] for r in quality.location_reference(loc, cust).collect()] == ["ZZ9"]
    with_null = cust.unionByName(spark.createDataFrame([(None,)], "cst_key string"))
    assert quality.location_reference(loc, with_null).count() == 0


def test_sales_measures_and_date_order(spark):
    rows = [("SO1", "P", 1, dt.date(2024, 1, 5), dt.date(2024, 1, 4), dt.date(2024, 1, 9), 20, 2, 10, None),
            ("SO2", "P", 1, dt.date(2024, 1, 5), None, dt.date(2024, 1, 5), 21, 2, 10, None),
            ("SO3", "P", 1, None, dt.date(2024, 1, 1), dt.date(2024, 1, 1), 20, 2, 10, None)]
    from starforge.schemas import SILVER
    sales = spark.createDataFrame(rows, struct(SILVER["crm_sales_details"]))
    assert [r[0] for r in quality.sales_date_order(sales).collect()] == ["SO1"]
    assert [r[0] for r in quality.sales_measures(sales).collect()] == ["SO2"]


def test_duplicate_lines_exact_despite_hash_collisions(spark):
    from starforge.plans.integrity import duplicate_sales_lines_from
    # Made-up lines: a true repeat (3 copies), and two different lines whose
    # row hashes collide because Spark's hash skips NULL columns.
    line = ("SO1", "P1", 7, 20240101, 20240102, 20240103, 10, 1, 10)
    a = ("A", None, None, None, None, None, None, None, None)
    b = (None, "A", None, None, None, None, None, None, None)
    df = _df(spark, "crm_sales_details", [line, line, line, a, b])
    got = [tuple(r) for r in duplicate_sales_lines_from(df).collect()]
    assert got == [line + (3,)]
