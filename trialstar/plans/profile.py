"""How well each field of the landed records is filled, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from trialstar.sources import schemas
from trialstar.sources.registry import PAGE_COLUMNS, valid_records


def leaves(kind: DataType, path: str = "") -> dict[str, tuple[DataType, bool]]:
    """``dotted path -> (type, whether it lies in a list)`` of every leaf; lists add no step of their own."""
    if isinstance(kind, ArrayType):
        return {p: (t, True) for p, (t, _) in leaves(kind.elementType, path).items()}
    if not isinstance(kind, StructType):
        return {path: (kind, False)}
    return {p: leaf for f in kind.fields for p, leaf in leaves(f.dataType, f"{path}.{f.name}".lstrip(".")).items()}


def _digests(value: Column, kind: DataType, in_list: bool) -> Column:
    """The distinct filled values as short digests; equal numbers have one digest (so 0.0 and -0.0)."""
    values = value if in_list else F.array(value)

    def digest(v: Column) -> Column:
        return F.unhex(F.md5((v + F.lit(0.0) if isinstance(kind, DoubleType) else v).cast("string")))

    filled = F.filter(values, lambda v: v.cast("string") != "")
    return F.coalesce(F.array_distinct(F.transform(filled, digest)), F.array().cast("array<binary>"))


def profile_fields(pages: DataFrame) -> DataFrame:
    """Per ingest date and field: records, records that fill it, distinct values, and whether it was lost.

    The scan reduces each record to digests of its values, so long texts are neither
    shuffled nor sorted.  Values are counted by two aggregations, first by value: a
    value that most records hold is summed up before it is shuffled.
    """
    found = leaves(schemas.PROTOCOL)
    names = {f"_f{i}": path for i, path in enumerate(found)}
    whole_row = F.md5(F.to_json(F.struct(*pages.columns)))
    fields = F.array(*[F.struct(F.lit(path).alias("field"), _digests(F.col(alias), *found[path]).alias("digests"))
                       for alias, path in names.items()])
    records = valid_records(pages, names).select(
        *PAGE_COLUMNS, whole_row.alias("row"), fields.alias("fields")).dropDuplicates([*PAGE_COLUMNS, "row"])
    values = records.select("ingest_date", F.inline("fields")).select(
        "ingest_date", "field", F.posexplode_outer("digests").alias("at", "digest"))
    by_value = values.groupBy("ingest_date", "field", "digest").agg(
        F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("n_first"))
    by_field = by_value.groupBy("ingest_date", "field").agg(
        F.sum("n_first").alias("n_records"),
        F.coalesce(F.sum(F.when(F.col("digest").isNotNull(), F.col("n_first"))), F.lit(0)).alias("n_filled"),
        F.count("digest").alias("n_distinct"))
    before = Window.partitionBy("field").orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, -1)
    was_filled = F.coalesce(F.max("n_filled").over(before) > 0, F.lit(False))
    return by_field.select("*", ((F.col("n_filled") == 0) & was_filled).alias("is_lost"))
