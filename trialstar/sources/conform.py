"""Reading shards whose schemas drifted into one declared schema.

Shards written by other tools do not always agree on types: a column is
BIGINT in one shard and DOUBLE in another, a list that was empty on every
row of a page is typed as a list of nulls, a nested field is missing.  One
declared-schema read fails on such files, and so does schema merging.
Here the shard files are grouped by their own schema, each group is read
as it is, converted column by column into the declared schema with
built-in expressions (``try_cast`` for leaves, rebuilt structs, ``transform``
over arrays), and the groups are unioned.  Fields the declared schema lacks are
dropped, fields a shard lacks are NULL.  A value that does not fit its declared
type becomes NULL too; :func:`misfit_fields` names these fields, so that their
records can be reported and kept apart.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructType,
)

from trialstar.sources import storage

#: Footers that are read at a time when shards are grouped by their schema.
FOOTER_READERS = 32


def conform_column(c: Column, source: DataType, target: DataType) -> Column:
    """``c`` (of type ``source``) as ``target``, field by field."""
    if source == target:
        return c
    if isinstance(source, NullType):
        return F.lit(None).cast(target)
    if isinstance(target, StructType):
        if not isinstance(source, StructType):
            return F.lit(None).cast(target)
        have = {f.name: f.dataType for f in source.fields}
        fields = [
            (conform_column(c.getField(f.name), have[f.name], f.dataType) if f.name in have
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields
        ]
        return F.when(c.isNull(), F.lit(None).cast(target)).otherwise(F.struct(*fields))
    if isinstance(target, ArrayType):
        if not isinstance(source, ArrayType):
            return F.lit(None).cast(target)
        return F.transform(c, lambda x: conform_column(x, source.elementType, target.elementType))
    if isinstance(target, MapType) or isinstance(source, (StructType, ArrayType, MapType)):
        return F.lit(None).cast(target)
    return F.when(_leaf_fits(c, source, target), c.try_cast(target))


def _leaf_fits(c: Column, source: DataType, target: DataType) -> Column:
    """Whether a value that is not NULL keeps its meaning as ``target``."""
    if isinstance(target, StringType):
        return F.lit(True)
    if isinstance(target, BooleanType) and isinstance(source, StringType):
        return F.lower(c).isin("true", "false", "1", "0")
    if isinstance(target, IntegralType) and isinstance(source, (DoubleType, FloatType, DecimalType)):
        # A count written as 120.0 is 120; a fractional value is no count.
        return (c == F.floor(c)) & (c >= -(2.0**63)) & (c < 2.0**63) & c.try_cast(target).isNotNull()
    if isinstance(target, IntegralType) and isinstance(source, StringType):
        return c.rlike(r"\A-?[0-9]+\z") & c.try_cast(target).isNotNull()
    return c.try_cast(target).isNotNull()


def _misfits(c: Column, source: DataType, target: DataType, path: str) -> list[tuple[str, Column]]:
    """``(path, condition)`` for every field below ``c`` that can lose its value."""
    if source == target or isinstance(source, NullType):
        return []
    if isinstance(source, StructType) and isinstance(target, StructType):
        have = {f.name: f.dataType for f in source.fields}
        return [m for f in target.fields if f.name in have for m in _misfits(
            c.getField(f.name), have[f.name], f.dataType, f"{path}.{f.name}" if path else f.name)]
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        # Nothing is known of the element yet; the conditions are built inside the lambda.
        if not _misfits(F.lit(None), source.elementType, target.elementType, ""):
            return []
        return [(path, F.exists(c, lambda x: reduce(or_, (
            F.coalesce(bad, F.lit(False)) for _, bad in _misfits(x, source.elementType, target.elementType, "")))))]
    if isinstance(target, StringType) and not isinstance(source, (StructType, ArrayType, MapType)):
        return []
    if isinstance(source, (StructType, ArrayType, MapType)) or isinstance(target, (StructType, ArrayType, MapType)):
        return [(path, c.isNotNull())]
    return [(path, c.isNotNull() & ~_leaf_fits(c, source, target))]


def misfit_fields(c: Column, source: DataType, target: DataType) -> Column:
    """The dotted paths below ``c`` whose values would be lost in conversion, as an array.

    A list counts as one field.
    """
    found = [F.when(bad, F.lit(path)) for path, bad in _misfits(c, source, target, "")]
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")


def conform_frame(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with exactly the declared columns and types."""
    have = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        (conform_column(F.col(f"`{f.name}`"), have[f.name], f.dataType) if f.name in have
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def _reader(spark: SparkSession, root: str):
    """A Parquet reader that keeps ``key=value`` folders under ``root`` as columns."""
    reader = spark.read
    if storage.is_dir(spark, root):
        reader = reader.option("basePath", root)
    return reader


def shard_groups(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Parquet files under ``root`` (a folder or one file) grouped by their own schema.

    Only footers are read, no data, and ``FOOTER_READERS`` of them at a time.
    """
    groups: dict[str, list[str]] = defaultdict(list)
    names = ((path, path.rsplit("/", 1)[1]) for path in storage.list_files_recursive(spark, root))
    paths = [p for p, name in names if name.endswith(".parquet") and not name.startswith(("_", "."))]
    reader = _reader(spark, root)
    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        for path, found in zip(paths, pool.map(lambda p: reader.parquet(p).schema.json(), paths), strict=True):
            groups[found].append(path)
    return dict(groups)


def read_conformed(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All shards under ``root`` in the declared schema, whatever each was written with.

    The files of one schema are read together (one scan per schema group);
    finding the groups reads each file's footer, which is what schema
    merging would read as well.
    """
    parts = [conform_frame(_reader(spark, root).parquet(*paths), schema)
             for paths in shard_groups(spark, root).values()]
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
