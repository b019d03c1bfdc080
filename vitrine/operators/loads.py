"""Daily loads of landing files into raw tables.

A run selects the landing rows whose load-date column equals the run date
(the first ten characters of the run timestamp), drops that column, checks
the table's required columns and appends.  Validation happens before any
write, so a rejected batch writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.catalog import quoted, required_columns

LOAD_DATE = "dt_refe_crga"


class LoadRejected(ValueError):
    """A load batch has nulls in required columns; nothing was written."""


def run_date(run_ts: str) -> str:
    """The run date: the first ten characters of the run timestamp."""
    return run_ts[:10]


def select_load_date(landing: DataFrame, run_ts: str, date_col: str = LOAD_DATE) -> DataFrame:
    """Rows whose load date equals the run date (exact text); empty dates never match."""
    return landing.filter(F.col(date_col) == F.lit(run_date(run_ts)))


def null_columns(columns: list[str]) -> Column:
    """The names of the null columns among ``columns``, joined by ',' (null if none)."""
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return F.when(names != F.lit(""), names)


def any_null(columns: list[str]) -> Column:
    """True when any of ``columns`` is null."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def required_null_counts(landing: DataFrame, columns: list[str], date_col: str = LOAD_DATE) -> DataFrame:
    """Per load date: lines, nulls per required column, bad lines, and loadability."""
    counts = [F.count(F.when(F.col(c).isNull(), 1)).cast("bigint").alias(f"null_{c}") for c in columns]
    per_date = landing.groupBy(F.col(date_col).alias("load_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        *counts,
        F.count(F.when(any_null(columns), 1)).cast("bigint").alias("n_bad_lines"),
    )
    return per_date.withColumn("loadable", F.col("n_bad_lines") == 0)


def checked_append(spark: SparkSession, batch: DataFrame, database: str, table: str) -> DataFrame:
    """Append ``batch`` to the table after checking its required columns.

    Raises LoadRejected, writing nothing, when a required value is null.
    The check is one pass that stops at the first bad row.
    """
    target = spark.table(quoted(database, table))
    columns = target.columns
    required = [c for c in columns if c in required_columns(spark, database, table)]
    rows = batch.select(*columns)
    if required and rows.filter(any_null(required)).limit(1).count() > 0:
        raise LoadRejected(f"null in a required column of {database}.{table}")
    rows.write.insertInto(quoted(database, table))
    return rows
