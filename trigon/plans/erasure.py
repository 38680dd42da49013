"""Erasing deleted accounts from every table that names them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join

#: Columns that hold account ids, by table. Dump lines name accounts in their text instead.
ID_COLUMNS = {"members": ["user_id"], "friendships": ["src", "dst"], "friend_events": ["user_id", "friend_id"]}


def deleted_accounts(members: DataFrame) -> DataFrame:
    """``account``: the ids of members whose status is exactly ``deleted``."""
    return members.where(F.col("status") == "deleted").select(F.col("user_id").alias("account")).distinct()


def without_accounts(table: DataFrame, accounts: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``table`` that name none of ``accounts`` in ``columns``, repeated rows as often as before."""
    for column in columns:
        table = spread_join(table, accounts.withColumnRenamed("account", column), column, "left_anti")
    return table


def lines_without_accounts(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """The dump lines that name none of ``accounts``.

    A line names an account if a whole run of digits anywhere in it is the account's id, leading
    zeros aside, whether or not the line can be parsed. Only ids and keys of lines are shuffled to
    find them, not the text.
    """
    key = F.struct("line_id", "file_name", F.xxhash64("line"))
    runs = F.array_distinct(F.regexp_extract_all("line", F.lit("[0-9]+"), F.lit(0)))
    named = lines.select(key.alias("key"), F.explode(runs).alias("run")).select("key", F.col("run").try_cast("long").alias("account"))
    hit = spread_join(named.where("account IS NOT NULL"), accounts, "account", "left_semi").select("key").distinct()
    return spread_join(lines.withColumn("key", key), hit, "key", "left_anti").drop("key")


def erase_deleted_accounts(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write ``members``, ``friendships``, ``friend_events`` and ``edge_lines`` without deleted accounts.

    Each table goes to a folder of its name under ``path``; the given ones stay as they are, to be
    replaced by the caller. Returns ``(table_name, rows_before, rows_erased)``. Run on its own
    result, the job erases nothing.
    """
    accounts = deleted_accounts(tables["members"])
    kept = {name: without_accounts(tables[name], accounts, columns) for name, columns in ID_COLUMNS.items()}
    kept["edge_lines"] = lines_without_accounts(tables["edge_lines"], accounts)
    report = []
    for name, rows in kept.items():
        target = os.path.join(path, name)
        rows.write.mode("errorifexists").parquet(target)
        before, after = tables[name].count(), rows.sparkSession.read.schema(rows.schema).parquet(target).count()
        report.append((name, before, before - after))
    return accounts.sparkSession.createDataFrame(report, "table_name string, rows_before long, rows_erased long")


# Reference SQL (DuckDB) over the four tables.
DELETED_ACCOUNT_ERASURE_SQL = """WITH gone AS (SELECT DISTINCT user_id AS id FROM members WHERE status = 'deleted'),
n AS (SELECT 'members' AS table_name, user_id IN (FROM gone) AS hit FROM members
      UNION ALL SELECT 'friendships', src IN (FROM gone) OR coalesce(dst IN (FROM gone), false) FROM friendships
      UNION ALL SELECT 'friend_events', user_id IN (FROM gone) OR coalesce(friend_id IN (FROM gone), false) FROM friend_events
      UNION ALL SELECT 'edge_lines', coalesce(list_has_any(
          [TRY_CAST(run AS BIGINT) FOR run IN regexp_extract_all(line, '[0-9]+')], (SELECT list(id) FROM gone)), false)
      FROM edge_lines)
SELECT table_name, count(*)::BIGINT AS rows_before, count(*) FILTER (WHERE hit)::BIGINT AS rows_erased FROM n GROUP BY table_name"""
