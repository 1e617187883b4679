"""Declarative data checks that return their violations.

Each check is declared as data (model, column, parameters) and all checks of
one kind are evaluated together: the rules are unioned into one narrow
``(model, column, value)`` DataFrame and counted with a single aggregation,
so adding a rule adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


@dataclass(frozen=True)
class Rule:
    model: str
    check: str
    columns: tuple[str, ...]
    values: tuple[str, ...] = field(default=())
    parent: str | None = None
    parent_column: str | None = None

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


def _union(parts: list[DataFrame]) -> DataFrame | None:
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _rules(rules: Sequence[Rule], check: str) -> list[Rule]:
    return [r for r in rules if r.check == check]


def not_null_failures(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Per rule: rows of the model where the column is NULL.

    All not-null rules of one model are counted in one pass with ``count_if``.
    """
    parts = []
    by_model: dict[str, list[Rule]] = {}
    for r in _rules(rules, "not_null"):
        by_model.setdefault(r.model, []).append(r)
    for model, rs in by_model.items():
        counts = models[model].agg(
            *[F.count_if(F.col(r.columns[0]).isNull()).alias(f"_{i}") for i, r in enumerate(rs)]
        )
        stacked = F.explode(
            F.array(
                *[F.struct(F.lit(r.column_name).alias("column_name"),
                           F.col(f"_{i}").cast("bigint").alias("failures"))
                  for i, r in enumerate(rs)]
            )
        )
        parts.append(counts.select(F.lit(model).alias("model"), stacked.alias("r"))
                     .select("model", "r.column_name", "r.failures"))
    return _union(parts)


def _values(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """The narrow union ``(model, column_name, value)`` of each rule's column as text."""
    return _union([
        models[r.model].select(
            F.lit(r.model).alias("model"),
            F.lit(r.column_name).alias("column_name"),
            F.col(r.columns[0]).cast("string").alias("value"),
        )
        for r in rules
    ])


def _zero_fill(spark: SparkSession, rules: Sequence[Rule], found: DataFrame,
               keys: Sequence[str]) -> DataFrame:
    """Every rule gets a row; rules with no violation report 0."""
    schema = StructType([StructField(k, StringType()) for k in keys])
    declared = spark.createDataFrame(
        [tuple(getattr(r, "model") if k == "model" else r.column_name for k in keys)
         for r in rules],
        schema,
    )
    return (declared.join(found, list(keys), "left")
            .withColumn("failures", F.coalesce(F.col("failures"), F.lit(0).cast("bigint"))))


def unique_failures(spark: SparkSession, models: Mapping[str, DataFrame],
                    rules: Sequence[Rule]) -> DataFrame:
    """Per rule: distinct non-NULL values that occur in more than one row."""
    rs = _rules(rules, "unique")
    dup = (
        _values(models, rs)
        .where(F.col("value").isNotNull())
        .groupBy("model", "column_name", "value")
        .count()
        .where(F.col("count") > 1)
        .groupBy("model", "column_name")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    return _zero_fill(spark, rs, dup, ("model", "column_name"))


def accepted_values_violations(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Per rule and offending value: rows holding a non-NULL value outside the list.

    Matching is exact and case-sensitive; booleans compare as ``true``/``false``.
    """
    parts = []
    for r in _rules(rules, "accepted_values"):
        v = F.col(r.columns[0]).cast("string")
        parts.append(
            models[r.model]
            .where(v.isNotNull() & ~v.isin(*r.values))
            .select(F.lit(r.model).alias("model"), F.lit(r.column_name).alias("column_name"),
                    v.alias("value"))
        )
    return _union(parts).groupBy("model", "column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )


def relationship_failures(spark: SparkSession, models: Mapping[str, DataFrame],
                          rules: Sequence[Rule]) -> DataFrame:
    """Per rule: child rows whose non-NULL foreign key has no parent row.

    All rules run as one anti-join: children ``(parent, key)`` against the
    union of every parent's key column, tagged by parent name.
    """
    rs = _rules(rules, "relationships")
    children = _union([
        models[r.model].where(F.col(r.columns[0]).isNotNull()).select(
            F.lit(r.model).alias("model"), F.lit(r.column_name).alias("column_name"),
            F.lit(r.parent).alias("parent"), F.col(r.columns[0]).alias("key"))
        for r in rs
    ])
    parents = _union([
        models[p].select(F.lit(p).alias("parent"), F.col(c).alias("key"))
        for p, c in sorted({(r.parent, r.parent_column) for r in rs})
    ]).distinct()
    orphans = (children.join(parents, ["parent", "key"], "left_anti")
               .groupBy("model", "column_name").agg(F.count(F.lit(1)).alias("failures")))
    schema = StructType([StructField("model", StringType()), StructField("column_name", StringType()),
                         StructField("parent", StringType())])
    declared = spark.createDataFrame([(r.model, r.column_name, r.parent) for r in rs], schema)
    return (declared.join(orphans, ["model", "column_name"], "left")
            .withColumn("failures", F.coalesce(F.col("failures"), F.lit(0).cast("bigint"))))


def unique_combination_failures(spark: SparkSession, models: Mapping[str, DataFrame],
                                rules: Sequence[Rule]) -> DataFrame:
    """Per rule: column combinations occurring in more than one row (NULLs count as values)."""
    rs = _rules(rules, "unique_combination_of_columns")
    combos = _union([
        models[r.model].select(
            F.lit(r.model).alias("model"), F.lit(r.column_name).alias("columns"),
            F.struct(*[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(r.columns)])
            .alias("combo"))
        for r in rs
    ])
    dup = (combos.groupBy("model", "columns", "combo").count().where(F.col("count") > 1)
           .groupBy("model", "columns").agg(F.count(F.lit(1)).alias("failures")))
    schema = StructType([StructField("model", StringType()), StructField("columns", StringType())])
    declared = spark.createDataFrame([(r.model, r.column_name) for r in rs], schema)
    return (declared.join(dup, ["model", "columns"], "left")
            .withColumn("failures", F.coalesce(F.col("failures"), F.lit(0).cast("bigint"))))


REPORT = StructType([
    StructField("model", StringType()), StructField("check", StringType()),
    StructField("column_name", StringType()), StructField("failures", LongType()),
])


def quality_report(spark: SparkSession, models: Mapping[str, DataFrame],
                   rules: Sequence[Rule]) -> DataFrame:
    """One row per declared rule with its failure count (0 is a pass).

    For value lists the count is the number of distinct offending values.
    """
    parts = [
        not_null_failures(models, rules).select(
            "model", F.lit("not_null").alias("check"), "column_name", "failures"),
        unique_failures(spark, models, rules).select(
            "model", F.lit("unique").alias("check"), "column_name", "failures"),
    ]
    av_rules = _rules(rules, "accepted_values")
    offending = (accepted_values_violations(models, rules)
                 .groupBy("model", "column_name").agg(F.count(F.lit(1)).alias("failures")))
    parts.append(_zero_fill(spark, av_rules, offending, ("model", "column_name")).select(
        "model", F.lit("accepted_values").alias("check"), "column_name", "failures"))
    parts.append(relationship_failures(spark, models, rules).select(
        "model", F.lit("relationships").alias("check"), "column_name", "failures"))
    parts.append(unique_combination_failures(spark, models, rules).select(
        "model", F.lit("unique_combination_of_columns").alias("check"),
        F.col("columns").alias("column_name"), "failures"))
    return _union(parts)
