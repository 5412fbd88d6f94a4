"""How many tasks a large shuffle is dealt over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task groups or compares at a time.
ROWS_A_TASK = 500_000


def many_tasks(spark: SparkSession, copies: int = 1) -> int:
    """Tasks for rows that grouping hardly reduces, each of them there ``copies`` times.

    Spark merges shuffle partitions until there is about one a core, and then
    a task has to hold a core's share of all groups. Four a core for each copy, or
    the session's number of partitions if that is larger, keep the share small.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * copies * spark.sparkContext.defaultParallelism)


def tasks_for(table: DataFrame) -> int | None:
    """Tasks that keep a task's share of a large stored table bounded; None where one a core does.

    Counting a stored table only reads its files' footers. A stream has no
    number of rows, and its tasks are fixed by its checkpoint.
    """
    if table.isStreaming:
        return None
    tasks = -(-table.count() // ROWS_A_TASK)
    return tasks if tasks > table.sparkSession.sparkContext.defaultParallelism else None


def dealt(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``rows`` dealt over ``tasks`` tasks by ``keys``, or as they are without a number."""
    return rows.repartition(tasks, *keys) if tasks else rows
