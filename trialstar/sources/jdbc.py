"""Appending committed staging rows into relational tables over JDBC.

Tables are appended in load order, the five entity tables before the four
link tables, so a database with foreign keys from links to entities accepts
every insert.  Spark's JDBC writer sends each task's rows as batched inserts
of ``batch_size`` rows (1,000 by default) over one connection per task;
``num_partitions`` caps the concurrent connections the database sees.  The
target tables are created on first use when they do not exist.  Timestamps
are written in the session time zone, so keep ``spark.sql.session.timeZone``
at UTC for UTC values in the database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialstar.sources import schemas
from trialstar.sources.staging import committed, staging_table_name

INSERT_ROWS = 1000


def append_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                 batch_size: int = INSERT_ROWS, num_partitions: int | None = None) -> None:
    """Append ``df`` to ``table`` in inserts of at most ``batch_size`` rows."""
    writer = df.write.mode("append").option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, properties=dict(properties or {}))


def append_committed_staging(tables: Mapping[str, DataFrame], batches: DataFrame, url: str,
                             properties: Mapping[str, str] | None = None,
                             batch_size: int = INSERT_ROWS) -> None:
    """Append the committed rows of the nine staging tables, entities before links.

    Whole-row copies are appended as they are; the ``batch_id`` column is kept.
    """
    for name in (*schemas.ENTITY_TABLES, *schemas.LINK_TABLES):
        rows = committed(tables[name], batches)
        append_table(rows, url, staging_table_name(name), properties, batch_size)


def table_counts(spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
                 ) -> DataFrame:
    """Rows in each of the nine target tables, counted by the database."""
    parts = []
    for name in schemas.STAGING:
        table = staging_table_name(name)
        query = f"(SELECT COUNT(*) AS n FROM {table}) counted"
        n = spark.read.jdbc(url, query, properties=dict(properties or {}))
        parts.append(n.select(F.lit(table).alias("table_name"),
                              F.col(n.columns[0]).cast("bigint").alias("rows_in_target")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
