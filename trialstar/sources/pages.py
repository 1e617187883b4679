"""Fetched result pages: JSON page files turned into landed shards.

A page file is one API response, ``{"studies": [{"protocolSection": ...}],
"nextPageToken": ...}``, stored as ``<root>/<ingest_date>/<run_id>/<page_no>.json``.
Landing turns every element of ``studies`` into one landed row in the shard
layout the rest of the library reads: a section given as an object becomes
the nested ``studies.protocolSection`` struct, one given as a JSON string is
kept as ``protocol_json`` text.  The day, run and page number come from the
file's path, the position from the element's place in the array, and the
fetch time from the file's modification time.

Files are read with a declared schema (no inference pass over the data) in
multi-line mode, since a page file is one JSON document.
"""

from __future__ import annotations

import json
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialstar.sources import storage
from trialstar.sources.registry import NCT_ID, with_protocol_fields
from trialstar.sources.schemas import PAGE_FILE, PROTOCOL, REGISTRY_PAGES

PAGE_GLOB = "*/*/*.json"
PAGE = ("ingest_date", "run_id", "page_no")
# A file stream skips files that are a week older than the newest one, and forgets
# those it took.  Pages come late and keep their old times, so no age counts as old.
ANY_AGE = "36500d"
# The record of taken pages lies under the landed shards; readers pass over names with an underscore.
TAKEN = "_taken"
PATH_PATTERN = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)/([0-9]+)\.json$"
# A file's open cost far above any split size puts every page file in an
# input split of its own, so each page is written as one shard.
ONE_FILE_PER_SPLIT = str(1 << 40)


def read_page_files(spark: SparkSession, root: str) -> DataFrame:
    """All page files under ``root`` as one row per file, with its path and modification time.

    A file that is not one well-formed JSON document fails the read.
    """
    df = (spark.read.schema(PAGE_FILE).option("multiLine", "true").option("mode", "FAILFAST")
          .json(f"{root.rstrip('/')}/{PAGE_GLOB}"))
    return _with_file(df)


def stream_page_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Page files under ``root`` as a stream: each file is taken once, in the batch that finds it.

    A half-written file stops the stream; a restart after its repair takes it whole.
    """
    reader = (spark.readStream.schema(PAGE_FILE).option("multiLine", "true")
              .option("mode", "FAILFAST").option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _with_file(reader.json(f"{root.rstrip('/')}/{PAGE_GLOB}"))


def _with_file(df: DataFrame) -> DataFrame:
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_modification_time").alias("_file_time"))


def _path_part(i: int) -> Column:
    return F.regexp_extract("_file", PATH_PATTERN, i)


def _page() -> list[Column]:
    """The page that a file holds, as its path says."""
    return [_path_part(1).cast("date").alias("ingest_date"), _path_part(2).alias("run_id"),
            _path_part(3).cast("int").alias("page_no")]


def landed_rows(files: DataFrame) -> DataFrame:
    """One landed row per study element of each page file, in the shard schema."""
    # Sections become text before they are dealt into rows, so each is turned into text once.
    sections = F.transform("studies", lambda study: F.struct(
        study["protocolSection"].alias("section"), F.to_json(study["protocolSection"]).alias("text")))
    elements = files.select(
        *_page(),
        F.col("_file_time").alias("fetched_at"),
        F.col("nextPageToken").alias("next_page_token"),
        F.posexplode(sections).alias("pos", "element"),
    )
    section, text = F.col("element.section"), F.col("element.text")
    is_text = F.coalesce(text.startswith('"'), F.lit(False))
    return elements.select(
        "ingest_date", "run_id", "page_no", F.col("pos").cast("int").alias("pos"), "fetched_at",
        "next_page_token",
        F.when(~is_text & text.startswith("{"),
               F.struct(F.from_json(text, PROTOCOL).alias("protocolSection"))).alias("studies"),
        F.when(is_text, F.try_variant_get(section, "$", "string")).alias("protocol_json"),
    ).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REGISTRY_PAGES.fields])


def _write_landed(rows: DataFrame, out: str, load: str) -> None:
    """Write one load's rows by ingest date; the same load written again replaces itself."""
    (rows.withColumn("load", F.lit(load)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingest_date", "load").parquet(out))


def land_pages(spark: SparkSession, root: str, out: str) -> None:
    """Land every page file under ``root`` into ``out``: Parquet shards by ingest date.

    Each page file becomes one shard file.  Landing new page folders later adds
    their shards next to the earlier ones.  The open-cost
    setting that keeps files apart is changed on the session only while the
    write is planned and run; run other jobs of the same session around it.
    """
    key = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, ONE_FILE_PER_SPLIT)
    try:
        _write_landed(landed_rows(read_page_files(spark, root)), out, uuid.uuid4().hex)
    finally:
        spark.conf.set(key, before)


def landed_summary(landed: DataFrame) -> DataFrame:
    """Per landed row: where it came from, its id as read and whether it came as text."""
    with_id = with_protocol_fields(landed, {"nct_id": NCT_ID})
    return with_id.select(
        "ingest_date", "run_id", "page_no", "pos", "next_page_token", "nct_id",
        F.col("protocol_json").isNotNull().alias("is_text"),
    )


def taken_pages(spark: SparkSession, out: str) -> DataFrame:
    """The pages that :func:`ingest_pages` landed in ``out``, each with the load that took it."""
    schema = "ingest_date date, run_id string, page_no int, load string"
    path = f"{out}/{TAKEN}"
    return spark.read.schema(schema).parquet(path) if storage.exists(spark, path) else spark.createDataFrame([], schema)


def _write_taken(files: DataFrame, path: str) -> None:
    """Write the names of a load's pages as one small file.

    Only the names travel to the task that writes it; the pages stay in the tasks that hold them.
    """
    files.select(*[F.col(f"_{name}").alias(name) for name in PAGE]).repartition(1).write.mode("overwrite").parquet(path)


def ingest_pages(spark: SparkSession, root: str, out: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Land the pages not taken yet, then stop.

    The stream's checkpoint records which files belong to which micro-batch, and
    ``out`` keeps a record of every page taken.  Neither looks at file
    times: a page is landed once, however late it comes, how old its file is,
    how often it is rewritten and whether the checkpoint was lost meanwhile.

    A micro-batch writes its rows first and its pages to the record last, both under
    a name of its own, so one that was stopped midway replaces what it left.
    """
    def land(files: DataFrame, number: int) -> None:
        stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        load = f"{stream}-{number}"
        paged = files.select("*", *[c.alias(f"_{name}") for name, c in zip(PAGE, _page(), strict=True)])
        known = taken_pages(spark, out).where(F.col("load") != load)
        same = [F.col(f"_{name}") == F.col(name) for name in PAGE]
        new = paged.join(known, same, "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_landed(landed_rows(new), out, load)
            _write_taken(new, f"{out}/{TAKEN}/load={load}")
        finally:
            new.unpersist()

    query = (stream_page_files(spark, root, max_files_per_trigger).writeStream.foreachBatch(land)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    """Landed shards written by :func:`land_pages` or :func:`ingest_pages`."""
    return spark.read.schema(REGISTRY_PAGES).parquet(out).select(*REGISTRY_PAGES.fieldNames())
