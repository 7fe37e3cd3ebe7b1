"""Data-quality audits of the raw inputs, run before cleaning.

Every audit is one distributed plan per table: scalar counts come from a
single global aggregate (no shuffle), distinct counts from a partial
(map-side) de-duplication followed by one shuffle, and the per-table results
are tiny frames joined on literal keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.parsing import date_is_bad, event_ts_is_bad, money_is_bad

DATE_COLUMNS = {"start_date", "end_date", "date", "signup_date", "order_date"}
EVENT_TIME_COLUMNS = {"event_ts"}
MONEY_COLUMNS = {"spend_usd", "revenue_usd", "budget_usd"}

# Raw table -> the column that identifies a row (None where no column does).
ROW_ID_COLUMNS = {
    "campaigns": "campaign_id",
    "daily_spend": None,
    "customers": "user_id",
    "purchases": None,
    "impressions": None,
    "ad_clicks": None,
}

# (table, column) checked against (master table, column).
REFERENCES = [
    ("daily_spend", "campaign_id", "campaigns", "campaign_id"),
    ("impressions", "campaign_id", "campaigns", "campaign_id"),
    ("ad_clicks", "campaign_id", "campaigns", "campaign_id"),
    ("purchases", "user_id", "customers", "user_id"),
    ("impressions", "user_id", "customers", "user_id"),
    ("ad_clicks", "user_id", "customers", "user_id"),
]


def _bad(name: str):
    if name in DATE_COLUMNS:
        return date_is_bad(name)
    if name in EVENT_TIME_COLUMNS:
        return event_ts_is_bad(name)
    if name in MONEY_COLUMNS:
        return money_is_bad(name)
    return F.lit(False)


def _typed_value(field: T.StructField) -> F.Column:
    """The column's value in one of three typed slots, so distinct keeps its type's equality."""
    c = F.col(field.name)
    text = c if isinstance(field.dataType, T.StringType) else F.lit(None).cast("string")
    num = c.cast("double") if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else F.lit(None).cast("double")
    whole = c.cast("bigint") if isinstance(field.dataType, (T.LongType, T.IntegerType)) else F.lit(None).cast("bigint")
    return F.struct(F.lit(field.name).alias("column_name"), text.alias("t"), num.alias("d"),
                    whole.alias("l"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: total rows, NULLs, unusable values and exact distinct non-NULL values."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.when(F.col(f.name).isNull(), True)).alias(f"n_{i}") for i, f in enumerate(fields)],
        *[F.count(F.when(_bad(f.name), True)).alias(f"b_{i}") for i, f in enumerate(fields)])
    per_column = counts.select(
        "total_rows",
        F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                     F.col(f"n_{i}").alias("null_values"), F.col(f"b_{i}").alias("bad_values"))
            for i, f in enumerate(fields)])).alias("c"))
    per_column = per_column.select("total_rows", "c.*")
    values = (df.select(F.explode(F.array(*[_typed_value(f) for f in fields])).alias("v"))
              .select("v.*")
              .where(F.col("t").isNotNull() | F.col("d").isNotNull() | F.col("l").isNotNull())
              .distinct()
              .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    return (per_column.join(values, "column_name", "left")
            .select(F.lit(table_name).alias("table_name"), "column_name", "position",
                    "total_rows", "null_values", "bad_values",
                    F.coalesce("distinct_values", F.lit(0)).alias("distinct_values")))


def raw_quality_profile(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Validation report over every column of every raw table, in table and column order."""
    parts = []
    for order, (name, df) in enumerate(raw_tables.items()):
        parts.append(column_profile(df, name).withColumn("_table_order", F.lit(order)))
    out = reduce(DataFrame.unionByName, parts)
    return (out.orderBy("_table_order", "position")
            .select("table_name", "column_name", "total_rows", "null_values", "bad_values",
                    "distinct_values"))


def duplicate_rows(df: DataFrame, table_name: str, id_column: str | None) -> DataFrame:
    """Rows, distinct rows, exact repeats and repeated identifiers of one raw table.

    Rows are grouped by all columns once (a partial aggregate folds repeats
    inside each task first); identifiers are grouped separately. The two
    one-row results are combined by a union and one small aggregate.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    rows = per_row.agg(F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    parts = rows.select(F.col("total_rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
                        F.lit(None).cast("bigint").alias("repeated_ids"))
    if id_column is not None:
        ids = (df.where(F.col(id_column).isNotNull()).groupBy(id_column).count()
               .agg(F.count(F.when(F.col("count") > 1, True)).alias("repeated_ids")))
        parts = parts.unionByName(ids.select(
            F.lit(None).cast("bigint").alias("total_rows"),
            F.lit(None).cast("bigint").alias("distinct_rows"), "repeated_ids"))
    out = parts.agg(F.coalesce(F.max("total_rows"), F.lit(0)).alias("total_rows"),
                    F.coalesce(F.max("distinct_rows"), F.lit(0)).alias("distinct_rows"),
                    F.max("repeated_ids").alias("repeated_ids"))
    return out.select(F.lit(table_name).alias("table_name"), "total_rows", "distinct_rows",
                      (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
                      "repeated_ids")


def duplicate_row_audit(raw_tables: dict[str, DataFrame]) -> DataFrame:
    parts = [duplicate_rows(df, name, ROW_ID_COLUMNS.get(name)).withColumn("_o", F.lit(i))
             for i, (name, df) in enumerate(raw_tables.items())]
    return reduce(DataFrame.unionByName, parts).orderBy("_o").drop("_o")


def orphan_references(source: DataFrame, table: str, column: str,
                      target: DataFrame, target_column: str) -> DataFrame:
    """Rows of ``source`` whose non-NULL ``column`` value is absent from ``target``.

    The source is reduced to one row per id value before the join, so a hot id
    is a single row on the join's input, and the target is de-duplicated so
    repeated master ids count as one match.
    """
    per_id = source.groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    known = (target.where(F.col(target_column).isNotNull())
             .select(F.col(target_column).alias("id")).distinct()
             .withColumn("known", F.lit(True)))
    orphan = F.col("id").isNotNull() & F.col("known").isNull()
    return (per_id.join(known, "id", "left")
            .agg(F.sum("n").alias("total_rows"),
                 F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
                 F.sum(F.when(orphan, F.col("n")).otherwise(0)).alias("orphan_rows"),
                 F.count(F.when(orphan, True)).alias("orphan_ids"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                    F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows"),
                    F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
                    F.col("orphan_ids").cast("bigint").alias("orphan_ids")))


def referential_integrity_audit(raw_tables: dict[str, DataFrame]) -> DataFrame:
    parts = [orphan_references(raw_tables[t], t, c, raw_tables[mt], mc).withColumn("_o", F.lit(i))
             for i, (t, c, mt, mc) in enumerate(REFERENCES)]
    return reduce(DataFrame.unionByName, parts).orderBy("_o").drop("_o")


# Reference SQL (DuckDB) over the raw tables.

_DATE_BAD = "({c} IS NOT NULL AND NOT (regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({c} AS DATE) IS NOT NULL))"
_TS_BAD = ("({c} IS NOT NULL AND NOT (regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
           "AND TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) IS NOT NULL))")
_MONEY_BAD = "({c} IS NOT NULL AND (lower(CAST({c} AS VARCHAR)) LIKE '%nan%' OR {c} < 0))"

_RAW_COLUMNS = {
    "campaigns": ["campaign_id", "campaign_name", "channel", "start_date", "end_date", "budget_usd", "objective"],
    "daily_spend": ["campaign_id", "date", "spend_usd"],
    "customers": ["user_id", "signup_date", "first_touch_channel"],
    "purchases": ["user_id", "order_date", "device", "revenue_usd"],
    "impressions": ["user_id", "campaign_id", "device", "country", "placement", "event_ts"],
    "ad_clicks": ["user_id", "campaign_id", "device", "country", "placement", "event_ts"],
}


def _bad_sql(c: str) -> str:
    if c in DATE_COLUMNS:
        return _DATE_BAD.format(c=c)
    if c in EVENT_TIME_COLUMNS:
        return _TS_BAD.format(c=c)
    if c in MONEY_COLUMNS:
        return _MONEY_BAD.format(c=c)
    return "FALSE"


def _profile_sql() -> str:
    parts = []
    order = 0
    for t, cols in _RAW_COLUMNS.items():
        for c in cols:
            parts.append(
                f"SELECT {order} AS o, '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS total_rows, "
                f"COUNT(*) - COUNT({c}) AS null_values, COUNT(*) FILTER (WHERE {_bad_sql(c)}) AS bad_values, "
                f"COUNT(DISTINCT {c}) AS distinct_values FROM {t}")
            order += 1
    return ("SELECT table_name, column_name, total_rows, null_values, bad_values, distinct_values FROM ("
            + " UNION ALL ".join(parts) + ") ORDER BY o")


RAW_QUALITY_PROFILE_SQL = _profile_sql()


def _dup_sql() -> str:
    parts = []
    for i, t in enumerate(_RAW_COLUMNS):
        idc = ROW_ID_COLUMNS[t]
        rep = ("(SELECT COUNT(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1))"
               .format(c=idc, t=t) if idc else "CAST(NULL AS BIGINT)")
        parts.append(
            f"SELECT {i} AS o, '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS total_rows, "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, {rep} AS repeated_ids")
    return ("SELECT table_name, total_rows, distinct_rows, total_rows - distinct_rows AS repeated_rows, "
            "repeated_ids FROM (" + " UNION ALL ".join(parts) + ") ORDER BY o")


DUPLICATE_ROW_AUDIT_SQL = _dup_sql()


def _ri_sql() -> str:
    parts = []
    for i, (t, c, mt, mc) in enumerate(REFERENCES):
        parts.append(
            f"SELECT {i} AS o, '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS total_rows, "
            f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
            f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {mc} FROM {mt} WHERE {mc} IS NOT NULL)) AS orphan_rows, "
            f"COUNT(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {mc} FROM {mt} WHERE {mc} IS NOT NULL)) AS orphan_ids "
            f"FROM {t}")
    return ("SELECT table_name, column_name, total_rows, null_rows, orphan_rows, orphan_ids FROM ("
            + " UNION ALL ".join(parts) + ") ORDER BY o")


REFERENTIAL_INTEGRITY_AUDIT_SQL = _ri_sql()
