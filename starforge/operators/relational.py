"""Projections, joins and groupings.

String keys are compared through ``fold`` (trailing spaces removed, upper
case) and NULL keys never match.  Joins carry no algorithm hint: Spark's
size estimate and adaptive execution pick a broadcast for a side that is
measured small and a sort-merge join otherwise, and adaptive execution
splits skewed partitions of the large side.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import fold


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns: ``{source: target}`` in output order."""
    return df.select([F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows with no business key."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def current_rows(df: DataFrame, end: str = "prd_end_dt") -> DataFrame:
    """Keep versions whose end date is open."""
    return df.where(F.col(end).isNull())


def _key_expr(df: DataFrame, name: str) -> Column:
    col = df[name]
    return fold(col) if dict(df.dtypes)[name] == "string" else col


def enrich(df: DataFrame, lookups: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Left-join attribute tables onto ``df``.

    Each lookup is ``(table, df_key, lookup_key)``.  String keys match after
    ``fold``.  Unmatched rows get NULLs; repeated lookup keys multiply rows.
    The lookup's key column is not kept.
    """
    out = df
    for table, left_key, right_key in lookups:
        cond = _key_expr(out, left_key) == _key_expr(table, right_key)
        out = out.join(table, cond, "left").drop(table[right_key])
    return out


def lookup_keys(fact: DataFrame, dims: Sequence[tuple], carry: Sequence[Sequence[str]] = ()) -> DataFrame:
    """Swap natural keys for surrogate keys.

    Each dimension is ``(dim, fact_key, dim_natural_key, surrogate)``.  Only
    the key columns of the dimension are read, plus any attribute columns
    listed for it in ``carry``.  Orphans stay, with a NULL surrogate; several
    matches multiply the fact row.
    """
    out = fact
    carry = list(carry) or [()] * len(dims)
    for (dim, fact_key, natural, surrogate), extra in zip(dims, carry):
        # Not a literal, so the optimizer keeps it as a join key instead of
        # folding it into a filter; -1 (a NULL natural key) matches nothing.
        dim_salt = F.when(F.col(natural).isNull(), F.lit(-1)).otherwise(F.lit(0))
        slim = dim.select(F.col(natural).alias("__natural"), F.col(surrogate), *extra,
                          dim_salt.alias("__salt_d"))
        left = fold(out[fact_key]) if dict(out.dtypes)[fact_key] == "string" else out[fact_key]
        right = fold(slim["__natural"]) if dict(slim.dtypes)["__natural"] == "string" else slim["__natural"]
        salted = out.withColumn("__salt_f", null_key_salt(left))
        cond = (left == right) & (salted["__salt_f"] == slim["__salt_d"])
        out = salted.join(slim, cond, "left").drop("__natural", "__salt_f", "__salt_d")
    return out


NULL_KEY_SPREAD = 1024


def null_key_salt(key: Column) -> Column:
    """0 for rows with a key; for NULL keys a value 1..NULL_KEY_SPREAD from the
    row's partition.  Used as a second join key, it spreads rows that cannot
    match (a NULL key never does) over many partitions instead of one, and
    needs no further column of the row."""
    spread = F.spark_partition_id() % NULL_KEY_SPREAD + 1
    return F.when(key.isNull(), spread).otherwise(F.lit(0))


def missing_keys(child: DataFrame, key: str, parent: DataFrame, parent_key: str,
                 null_aware: bool = True) -> DataFrame:
    """Child rows whose key is absent from the parent (an anti join).

    With ``null_aware`` (the default) the test follows ``NOT IN``: a NULL
    child key is never returned, a NULL anywhere in the parent keys returns
    nothing, and an empty parent returns every non-NULL child key.  This is
    planned as a ``left_anti`` join plus a one-row aggregate over the parent,
    so no side has to be broadcast whatever its size.  Without it, a plain
    ``left_anti`` join is used and NULL child keys are returned.
    """
    ckey = _key_expr(child, key)
    pkeys = parent.select(_key_expr(parent, parent_key).alias("__pk"))
    if not null_aware:
        return child.join(pkeys, ckey == pkeys["__pk"], "left_anti")
    parent_has_null = pkeys.agg(F.max(F.col("__pk").isNull().cast("int"))).scalar()
    absent = child.where(ckey.isNotNull()).join(pkeys, ckey == pkeys["__pk"], "left_anti")
    return absent.where(F.coalesce(parent_has_null, F.lit(0)) == 0)


def fold_group_agg(df: DataFrame, text_keys: Sequence[str], other_keys: Sequence[Column | str],
                   aggs: Sequence[Column]) -> DataFrame:
    """Group on ``fold`` of text keys, showing each group's smallest original value.

    ``other_keys`` group exactly.  NULL forms its own group.  Output columns
    are the text keys (under their own names), the other keys, then ``aggs``.
    """
    folded = [fold(F.col(k)).alias(f"__fold_{k}") for k in text_keys]
    groups = [*folded, *[F.col(k) if isinstance(k, str) else k for k in other_keys]]
    shown = [F.min(k).alias(k) for k in text_keys]
    out = df.groupBy(*groups).agg(*shown, *aggs)
    return out.drop(*[f"__fold_{k}" for k in text_keys])


#: Rows that one task groups or sorts; more rows are dealt to more tasks.
ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``keys`` to as many tasks as they need.

    Grouping by these keys (or more) then takes no further shuffle, and a
    task's memory does not grow with the table.  When the session's number of
    shuffle partitions is enough, ``df`` stays as it is.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    enough = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > enough else df
