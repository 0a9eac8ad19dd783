"""Customer records over time and across ids.

* ``merge_customer_extract`` and ``customer_versions`` keep every customer's
  history while extracts arrive.
* ``duplicate_customers_from`` finds people who are registered more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge import AS_OF_DEFAULT
from starforge.functions.text import fold, is_blank
from starforge.operators.links import linked_groups
from starforge.plans.silver import SILVER_CTES, customer_clean_columns, silver_frames
from starforge.schemas import BRONZE, columns
from starforge.session import checkpoint_root, work_dir
from starforge.sources.tables import read_source

RECORD_KEY = ["cst_id", "cst_create_date"]
RECORD_VALUES = [c for c in columns(BRONZE["crm_cust_info"]) if c not in RECORD_KEY]
TRACKED = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def _one_per_day(records: DataFrame) -> DataFrame:
    """The record that counts for each customer and date: the smallest in its other columns, NULLs first."""
    return (records.where(F.col("cst_id").isNotNull()).groupBy(*RECORD_KEY)
            .agg(F.min(F.struct(*RECORD_VALUES)).alias("record")))


def merge_customer_extract(extract: DataFrame, path: str) -> None:
    """Add an extract's customer records to the history table at ``path``.

    Only records that the table lacks, or that win against the one it has for
    the same customer and date, are appended.  Stored rows are never changed,
    so extracts may come in any order, loading one again adds nothing, and a
    load that stopped half-way is completed by running it again.
    """
    spark = extract.sparkSession
    extract.select(*RECORD_KEY, *RECORD_VALUES).limit(0).write.mode("ignore").parquet(path)
    held = _one_per_day(spark.read.schema(BRONZE["crm_cust_info"]).parquet(path)).select(
        F.col("cst_id").alias("held_id"), F.col("cst_create_date").alias("held_date"), F.col("record").alias("held"))
    same = (F.col("cst_id") == F.col("held_id")) & F.col("cst_create_date").eqNullSafe(F.col("held_date"))
    (_one_per_day(extract).join(held, same, "left")
     .where(F.col("held").isNull() | (F.col("record") < F.col("held")))
     .select(*RECORD_KEY, "record.*").write.mode("append").parquet(path))


def customer_versions(records: DataFrame) -> DataFrame:
    """Every customer's versions with validity ranges, from the records of a history table.

    A record starts a version if a cleaned attribute differs from the record
    before it; an undated record comes first.  A version ends the day before
    the next one starts.  A customer has one record a date at most, so the
    windows stay small however often a customer was sent.
    """
    cleaned = _one_per_day(records).select(*RECORD_KEY, "record.*").select(*customer_clean_columns())
    in_order = Window.partitionBy("cst_id").orderBy(F.col("cst_create_date").asc_nulls_first())
    values = F.struct(*TRACKED)
    changes = (cleaned.withColumn("__before", F.lag(values).over(in_order))
               .where(F.col("__before").isNull() | (values != F.col("__before"))))
    following = F.lead("cst_create_date").over(in_order)
    return changes.select(
        "cst_id", F.row_number().over(in_order).alias("version"), *TRACKED,
        F.col("cst_create_date").alias("valid_from"), F.date_sub(following, 1).alias("valid_to"),
        F.lead(F.lit(1)).over(in_order).isNull().alias("is_current"))


def _with_two_left_out(text: Column) -> Column:
    """``text`` and all texts that remain when one or two of its characters are left out, as hashes."""
    def without(value: Column, at: Column) -> Column:
        # Position 0 leaves nothing out.
        return F.when(at == 0, value).otherwise(
            F.concat(F.substring(value, F.lit(1), at - 1), F.substring(value, at + 1, F.length(value))))

    places = F.sequence(F.lit(0), F.length(text))
    return F.array_distinct(F.flatten(F.transform(places, lambda first: F.transform(
        F.sequence(F.lit(0), F.greatest(first - 1, F.lit(0))),
        lambda second: F.xxhash64(without(without(text, first), second))))))


def _similar_names(named: DataFrame, crowd: int) -> DataFrame:
    """Pairs (a, b) of ``first`` ids whose names are at most two edits apart on one birth date.

    On a date with up to ``crowd`` names each is compared with the others, so
    the work for a name is bounded.  On other dates, only names that share a
    remainder are compared.  A name has a hundred remainders or more, which
    Spark's size estimates do not foresee: they are spread over all tasks, and
    the hint keeps them from being sent to every executor.
    """
    sizes = named.groupBy("bdate").agg(F.count(F.lit(1)).alias("names")).where("names > 1")
    shared = named.join(sizes, "bdate")
    tasks = int(named.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    crowded = (shared.where(F.col("names") > crowd).repartition(tasks, "bdate", "name")
               .withColumn("rest", F.explode(_with_two_left_out(F.col("name")))))

    def close(names: DataFrame, keys: list[str]) -> DataFrame:
        other = names.select(*keys, F.col("name").alias("other_name"), F.col("first").alias("other"))
        return (names.join(other, keys).where("name < other_name")
                .where(F.levenshtein("name", "other_name", 2) >= 0).select(F.col("first").alias("a"), F.col("other").alias("b")))

    return close(shared.where(F.col("names") <= crowd), ["bdate"]).union(close(crowded.hint("merge"), ["bdate", "rest"]))


def duplicate_customers_from(customers: DataFrame, demographics: DataFrame, crowd: int = 1000) -> DataFrame:
    """Customers who share a birth date and nearly share a name with another, in groups.

    Names match if at most two inserted, deleted or replaced characters part
    them.  Two such names are equal once the right two characters, at most,
    are left out of each; where more than ``crowd`` names share a birth date,
    equal remainders thus find every match, and the distance is then checked.
    Customers of one name and birth date count as one name.
    """
    blank = is_blank("cst_firstname") & is_blank("cst_lastname")
    names = customers.where(~blank).select("cst_id", fold("cst_key").alias("number"), F.upper(F.concat(
        F.coalesce("cst_firstname", F.lit("")), F.lit(" "), F.coalesce("cst_lastname", F.lit("")))).alias("name"))
    born = demographics.where("bdate is not null").select(fold("cid").alias("number"), "bdate").distinct()
    checkpoint_root(customers.sparkSession)
    people = names.join(born, "number").select("cst_id", "bdate", "name").checkpoint()
    # The smallest id of a name and birth date stands for all of them.
    named = people.groupBy("bdate", "name").agg(F.min("cst_id").alias("first")).checkpoint()
    same = people.join(named, ["bdate", "name"]).select(F.col("cst_id").alias("a"), F.col("first").alias("b"))
    groups = linked_groups(_similar_names(named, crowd).union(same))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return (customers.join(groups.join(sizes, "group_id"), F.col("cst_id") == F.col("id"))
            .select("cst_id", "group_id", "group_size", "cst_firstname", "cst_lastname"))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the CRM customer extract into a new history table and list all versions."""
    path = work_dir(spark, "customer-history")
    merge_customer_extract(read_source(spark, source_dir, "crm_cust_info"), path)
    return customer_versions(spark.read.schema(BRONZE["crm_cust_info"]).parquet(path))


def duplicate_customers(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    silver = silver_frames(spark, source_dir, as_of, ["crm_cust_info", "erp_cust_az12"])
    return duplicate_customers_from(silver["crm_cust_info"], silver["erp_cust_az12"])


# Reference SQL (DuckDB dialect).
CUSTOMER_HISTORY_SQL = """
WITH records AS (
  SELECT DISTINCT ON (cst_id, cst_create_date) cst_id, cst_create_date, cst_key,
         trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
         coalesce(map {'M': 'MARRIED', 'S': 'SINGLE'}[upper(trim(cst_marital_status, ' '))], 'N/A') AS cst_marital_status,
         coalesce(map {'M': 'MALE', 'F': 'FEMALE'}[upper(trim(cst_gndr, ' '))], 'N/A') AS cst_gndr
  FROM crm_cust_info c WHERE cst_id IS NOT NULL
  ORDER BY cst_id, cst_create_date, c.cst_key NULLS FIRST, c.cst_firstname NULLS FIRST, c.cst_lastname NULLS FIRST,
           c.cst_marital_status NULLS FIRST, c.cst_gndr NULLS FIRST),
compared AS (
  SELECT *, row_number() OVER w AS place,
         cst_key IS DISTINCT FROM lag(cst_key) OVER w OR cst_firstname IS DISTINCT FROM lag(cst_firstname) OVER w
         OR cst_lastname IS DISTINCT FROM lag(cst_lastname) OVER w OR cst_gndr IS DISTINCT FROM lag(cst_gndr) OVER w
         OR cst_marital_status IS DISTINCT FROM lag(cst_marital_status) OVER w AS changed
  FROM records WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST))
SELECT cst_id, CAST(row_number() OVER w AS INTEGER) AS version, cst_key, cst_firstname, cst_lastname,
       cst_marital_status, cst_gndr, cst_create_date AS valid_from,
       lead(cst_create_date) OVER w - 1 AS valid_to, lead(place) OVER w IS NULL AS is_current
FROM compared WHERE place = 1 OR changed
WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST)
"""

DUPLICATE_CUSTOMERS_SQL = f"""WITH RECURSIVE {SILVER_CTES},
people AS (
  SELECT DISTINCT cst_id, bdate, upper(coalesce(cst_firstname, '') || ' ' || coalesce(cst_lastname, '')) AS name
  FROM silver_customers JOIN silver_demographics ON upper(rtrim(cst_key, ' ')) = upper(rtrim(cid, ' '))
  WHERE bdate IS NOT NULL AND trim(coalesce(cst_firstname, '') || coalesce(cst_lastname, ''), ' ') != ''),
matches AS (
  SELECT DISTINCT a.cst_id AS a, b.cst_id AS b FROM people a JOIN people b USING (bdate)
  WHERE a.cst_id != b.cst_id AND levenshtein(a.name, b.name) <= 2),
reached AS (SELECT a, b FROM matches UNION SELECT r.a, m.b FROM reached r JOIN matches m ON r.b = m.a),
grouped AS (SELECT a AS cst_id, min(b) AS group_id FROM reached GROUP BY a)
SELECT cst_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, cst_firstname, cst_lastname
FROM grouped JOIN silver_customers USING (cst_id)
"""
