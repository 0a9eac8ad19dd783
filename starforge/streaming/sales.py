"""Streaming jobs over arriving extract files.

* ``silver_sales_stream``: cleans order lines as they arrive and appends them
  to a Parquet file sink; the sink's commit log makes each micro-batch land
  exactly once.
  Stores given to the table-writing streams should keep only a few of their
  own versions (``TableStore(keep_own_versions=2)``), since every micro-batch
  writes a new version.
* ``unique_sales_stream``: the same without lines that were sent before, which
  it finds in its own table.
* ``daily_sales_stream``: running totals per order date, with late lines.  The aggregate
  state holds one row per calendar day (bounded by the calendar, not by the
  data), so lines dated long before their neighbours still count; there is no
  watermark to drop them.  Each micro-batch rewrites the small totals table
  as a new version (complete mode), so replaying a batch is harmless.
* ``latest_customers_stream``: the newest record per customer.  The same
  ``min(struct(...))`` aggregate as the batch plan keeps the winning record
  in state, whatever the arrival order; each micro-batch's changed customers
  are merged into the table by id.
* ``landing_parse_stream``: classifies landed lines as they arrive; valid
  lines and quarantined lines go to two file sinks.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge import AS_OF_DEFAULT
from starforge.operators import spread
from starforge.plans.silver import SILVER_SALES_SQL, clean_customers, clean_sales, sales_clean_columns, stamp_load_time
from starforge.schemas import BRONZE, SILVER, columns, struct
from starforge.sources.landing import classify_lines, rejected_lines, valid_lines
from starforge.session import work_dir
from starforge.sources.tables import table_path
from starforge.sources.warehouse import TableStore

LANDING_SCHEMA = "file_name string, line_no bigint, line string"
ARRIVALS_SCHEMA = "ord_num string, received_at timestamp_ntz"

#: Order-line columns that cleaning changes, and the columns that hold them as they were sent.
AS_SENT = {c: f"_sent_{c}" for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_price")}

#: Order lines in the largest piece of a Parquet file that Spark gives to one task.
MOST_LINES_READ = 10_000_000


def table_stream(spark: SparkSession, folder: str, name: str, ddl: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they appear in ``folder``.

    Files named ``<name>.parquet`` and files inside a ``<name>.parquet``
    folder are both picked up.
    """
    reader = spark.readStream.schema(struct(ddl or BRONZE[name]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table_dir = os.path.join(folder, f"{name}.parquet")
    if _is_dir(spark, table_dir):
        return reader.parquet(table_dir)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def silver_sales_stream(raw: DataFrame, out_path: str, checkpoint: str,
                        as_of: str = AS_OF_DEFAULT, available_now: bool = True) -> StreamingQuery:
    """Append cleaned order lines to a Parquet folder."""
    writer = (clean_sales(raw, as_of).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    return _start(writer, available_now)


def append_unique_sales(lines: DataFrame, path: str, as_of: str = AS_OF_DEFAULT) -> None:
    """Add the cleaned form of those raw ``lines`` that the table at ``path`` lacks, each once.

    Beside the silver columns the table keeps the values ``AS_SENT``, so it
    can tell every raw line.  An append that stopped half-way is completed by
    running it again.
    """
    names = columns(BRONZE["crm_sales_details"])
    lines = lines.select(names)
    # Counting them would read a micro-batch once more.
    most = lines.rdd.getNumPartitions() * MOST_LINES_READ
    if _is_dir(lines.sparkSession, path):
        sent = ", ".join(f"{column} int" for column in AS_SENT.values())
        table = lines.sparkSession.read.schema(struct(f"{SILVER['crm_sales_details']}, {sent}")).parquet(path)
        # A repeat has the order date of its line, so lines of other dates are not shuffled.
        days = F.broadcast(lines.select(F.col("sls_order_dt").alias("__day")).distinct())
        held = (table.select([F.col(AS_SENT.get(c, c)).alias(c) for c in names])
                .join(days, F.col("sls_order_dt").eqNullSafe(F.col("__day")), "left_semi"))
        both = lines.withColumn("__held", F.lit(False)).unionByName(held.withColumn("__held", F.lit(True)))
        new = (spread(both, most + table.count(), *names).groupBy(names).agg(F.max("__held").alias("__held"))
               .where(~F.col("__held")))
    else:
        new = spread(lines, most, *names).distinct()
    cleaned = stamp_load_time(new.select(*sales_clean_columns(), *[F.col(c).alias(sent) for c, sent in AS_SENT.items()]), as_of)
    # Each task publishes its own file, so nothing that a stopped append left behind is published later.
    (cleaned.select(*columns(SILVER["crm_sales_details"]), *AS_SENT.values()).write.mode("append")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path))


def unique_sales(spark: SparkSession, path: str) -> DataFrame:
    """The silver order lines in the table that ``unique_sales_stream`` keeps at ``path``."""
    return spark.read.parquet(path).drop(*AS_SENT.values())


def unique_sales_stream(raw: DataFrame, out_path: str, checkpoint: str,
                        as_of: str = AS_OF_DEFAULT, available_now: bool = True) -> StreamingQuery:
    """Append cleaned order lines to a Parquet folder, each distinct raw line once.

    A line may be repeated after any time.  The table itself tells which lines
    were seen, so the stream keeps no state, and a micro-batch that runs again
    after a stop adds only what is missing.  Read the table with ``unique_sales``.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        append_unique_sales(batch, out_path, as_of)
    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    return _start(writer, available_now)


def daily_totals(cleaned: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Totals per order date, and how many of the lines are late.

    Extracts arrive the night after the order date; a line is late when its
    order was first received on a later day than that.  ``arrivals`` has one
    or more receipts per order, so it is reduced to the earliest one first.
    """
    received = (arrivals.where(F.col("received_at").isNotNull())
                .groupBy(_order("ord_num").alias("__order"))
                .agg(F.to_date(F.min("received_at")).alias("__received")))
    lines = cleaned.withColumn("__of_order", _order("sls_ord_num"))
    late = F.col("__received") > F.date_add("sls_order_dt", 1)
    return (lines.join(received, F.col("__of_order") == F.col("__order"), "left")
            .groupBy(F.col("sls_order_dt").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("sls_sales").cast("bigint").alias("total_sales"),
                 F.sum("sls_quantity").cast("bigint").alias("total_quantity"),
                 F.count_if(late).alias("late_lines")))


def _order(column: str) -> Column:
    """An order number without padding and case."""
    return F.upper(F.trim(column))


def daily_sales_stream(raw: DataFrame, arrivals: DataFrame, store: TableStore, checkpoint: str,
                       table=("gold", "daily_sales"), as_of: str = AS_OF_DEFAULT,
                       available_now: bool = True) -> StreamingQuery:
    """Keep a daily totals table up to date as order lines arrive."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, *table)
    writer = (daily_totals(clean_sales(raw, as_of), arrivals).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return _start(writer, available_now)


def latest_customers_stream(raw: DataFrame, store: TableStore, checkpoint: str,
                            table=("silver", "crm_cust_info"), as_of: str = AS_OF_DEFAULT,
                            available_now: bool = True) -> StreamingQuery:
    """Upsert the cleaned newest record per customer id as records arrive."""
    def upsert(changed: DataFrame, batch_id: int) -> None:
        if store.exists(*table):
            current = store.table(*table)
            kept = current.join(changed.select("cst_id"), "cst_id", "left_anti")
            merged = kept.unionByName(changed)
        else:
            merged = changed
        store.write(merged, *table)
    writer = (clean_customers(raw, as_of).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    return _start(writer, available_now)


def landing_parse_stream(lines: DataFrame, out_path: str, rejects_path: str, checkpoint: str,
                         available_now: bool = True) -> list[StreamingQuery]:
    """Parse landed lines continuously into valid rows and quarantined lines."""
    classified = classify_lines(lines)
    queries = []
    for frame, path, name in ((valid_lines(classified), out_path, "valid"),
                              (rejected_lines(classified), rejects_path, "rejects")):
        writer = (frame.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", os.path.join(checkpoint, name))
                  .option("path", path))
        queries.append(_start(writer, available_now))
    return queries


def _run(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


# Query entry points: each streams the table in ``source_dir`` to the end
# (available-now trigger) into a fresh folder under the shared checkpoint
# root and returns the result as a batch DataFrame.

def _folder(spark: SparkSession, name: str) -> str:
    return work_dir(spark, name)


def stream_silver_sales(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    base = _folder(spark, "stream-silver-sales")
    out = os.path.join(base, "out")
    _run(silver_sales_stream(table_stream(spark, source_dir, "crm_sales_details"),
                             out, os.path.join(base, "checkpoint"), as_of))
    return spark.read.parquet(out)


def stream_unique_sales(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    base = _folder(spark, "stream-unique-sales")
    out = os.path.join(base, "out")
    _run(unique_sales_stream(table_stream(spark, source_dir, "crm_sales_details"),
                             out, os.path.join(base, "checkpoint"), as_of))
    return unique_sales(spark, out)


def stream_daily_sales(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    base = _folder(spark, "stream-daily-sales")
    store = TableStore(spark, os.path.join(base, "warehouse"), keep_own_versions=2)
    arrivals = spark.read.schema(ARRIVALS_SCHEMA).parquet(table_path(source_dir, "sales_arrivals"))
    _run(daily_sales_stream(table_stream(spark, source_dir, "crm_sales_details"), arrivals, store,
                            os.path.join(base, "checkpoint"), as_of=as_of))
    return store.table("gold", "daily_sales")


def stream_latest_customers(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    base = _folder(spark, "stream-latest-customers")
    store = TableStore(spark, os.path.join(base, "warehouse"), keep_own_versions=2)
    _run(latest_customers_stream(table_stream(spark, source_dir, "crm_cust_info"), store,
                                 os.path.join(base, "checkpoint"), as_of=as_of))
    return store.table("silver", "crm_cust_info")


def stream_landing_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    base = _folder(spark, "stream-landing")
    out = os.path.join(base, "out")
    rejects = os.path.join(base, "rejects")
    lines = table_stream(spark, source_dir, "landing_lines", LANDING_SCHEMA)
    _run(landing_parse_stream(lines, out, rejects, os.path.join(base, "checkpoint")))
    return spark.read.parquet(out)


# Reference SQL (DuckDB dialect) for the final daily totals.
DAILY_SALES_SQL = f"""WITH s AS ({SILVER_SALES_SQL}),
a AS (SELECT upper(trim(ord_num, ' ')) AS ord, CAST(min(received_at) AS DATE) AS received FROM sales_arrivals GROUP BY 1)
SELECT sls_order_dt AS order_date, count(*) AS line_count,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales, CAST(sum(sls_quantity) AS BIGINT) AS total_quantity,
       count(*) FILTER (WHERE received - sls_order_dt > 1) AS late_lines
FROM s LEFT JOIN a ON upper(trim(sls_ord_num, ' ')) = ord GROUP BY 1
"""

# Distinct raw lines, cleaned.
UNIQUE_SALES_SQL = f"WITH crm_sales_details AS (SELECT DISTINCT * FROM main.crm_sales_details) {SILVER_SALES_SQL}"
