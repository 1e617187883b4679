"""Questions about the landed records themselves: latest versions, repeated pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialstar.functions import iso_date
from trialstar.sources.registry import valid_records

VERSION_FIELDS = {
    "overall_status": "statusModule.overallStatus",
    "last_update_text": "statusModule.lastUpdatePostDateStruct.date",
}


def record_versions(pages: DataFrame) -> DataFrame:
    """Valid landed records with the fields that rank their versions."""
    return valid_records(pages, VERSION_FIELDS).select(
        "nct_id", "overall_status", iso_date("last_update_text").alias("last_update_date"),
        "fetched_at", "page_no", "pos",
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per ``nct_id``: the most recently updated version and how often the id landed.

    The winner has the greatest update date (unparsable dates rank lowest),
    then fetch time, then page and position.  Works on landed records and,
    unchanged, on partial results of earlier runs (``n_records`` and
    ``n_dates`` must then be recomputed from the dates, see the streaming job).
    """
    rank = F.struct("last_update_date", "fetched_at", "page_no", "pos", "overall_status")
    return versions.groupBy("nct_id").agg(
        F.max(rank).alias("w"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("last_update_date").alias("n_dates"),
    ).select("nct_id", F.col("w.overall_status").alias("overall_status"),
             F.col("w.last_update_date").alias("last_update_date"),
             F.col("w.fetched_at").alias("fetched_at"), "n_records", "n_dates")


def repeated_pages(pages: DataFrame) -> DataFrame:
    """Pages whose content equals an earlier page of the same run and day.

    A page's content is its distinct rows ``(pos, protocol_json, studies)`` in
    position order.  Each row is fingerprinted (SHA-256 of its JSON form),
    each page by the ordered list of its row fingerprints, and pages are then
    grouped by fingerprint within their run: the smallest page number is the
    original.  A page holds at most one API page of rows, so collecting its
    fingerprints is bounded.
    """
    rows = pages.select("ingest_date", "run_id", "page_no", "pos", "protocol_json", "studies")
    fingerprinted = rows.select(
        "ingest_date", "run_id", "page_no", "pos",
        F.sha2(F.to_json(F.struct("pos", "protocol_json", "studies")), 256).alias("fp"),
    ).distinct()
    page_fp = fingerprinted.groupBy("ingest_date", "run_id", "page_no").agg(
        F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "fp"))),
                                        lambda r: F.concat_ws(":", r["pos"].cast("string"), r["fp"])),
                            ","), 256).alias("content"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    first = page_fp.groupBy("ingest_date", "run_id", "content").agg(
        F.min("page_no").alias("first_page_no"))
    return (page_fp.join(first, ["ingest_date", "run_id", "content"])
            .where(F.col("page_no") > F.col("first_page_no"))
            .select("ingest_date", "run_id", "page_no", "first_page_no", "n_rows"))


def run_completeness(pages: DataFrame) -> DataFrame:
    """Per extraction run: its pages, the missing ones and the page from which to resume.

    Every page stands for itself and asks for the next one, and each run asks for page
    1.  Numbers that are asked for but not there are where the run broke off, so
    the first gap is found by two aggregations, without sorting a run's pages.
    """
    have = pages.where("page_no >= 1").groupBy("run_id", "page_no").agg(
        F.bool_or(F.col("next_page_token").isNull()).alias("is_end"))
    asked = F.explode(F.array(*[
        F.struct(F.lit(there).alias("is_there"), number.cast("bigint").alias("number"))
        for there, number in ((True, F.col("page_no")), (False, F.col("page_no") + F.lit(1).cast("bigint")),
                              (False, F.lit(1)))]))
    numbers = have.select("run_id", "is_end", asked.alias("n")).groupBy("run_id", "n.number").agg(
        F.bool_or("n.is_there").alias("is_there"), F.bool_or(F.col("is_end") & F.col("n.is_there")).alias("is_end"))
    runs = numbers.groupBy("run_id").agg(
        F.count_if("is_there").alias("n_pages"), F.max(F.when(F.col("is_there"), F.col("number"))).alias("last_page"),
        F.min(F.when(~F.col("is_there"), F.col("number"))).alias("gap"), F.bool_or("is_end").alias("ended"))
    missing = F.col("last_page") - F.col("n_pages")
    complete = (missing == 0) & F.col("ended")
    return runs.select("run_id", "n_pages", F.col("last_page").cast("int").alias("last_page"),
                       missing.alias("n_missing"), complete.alias("is_complete"),
                       F.when(~complete, F.col("gap")).alias("resume_page"))


def load_backlog(landed: DataFrame, studies: DataFrame) -> DataFrame:
    """Landed and loaded versions of every study side by side, and which of them is behind.

    ``landed`` is what :func:`latest_versions` returns; ``studies`` holds the study dimension's
    ``nct_id`` and ``source_last_updated_date``.
    """
    loaded = studies.groupBy("nct_id").agg(F.max(iso_date("source_last_updated_date")).alias("loaded_date"),
                                           F.lit(True).alias("is_loaded"))
    both = landed.select("nct_id", F.col("last_update_date").alias("landed_date"), F.lit(True).alias("is_landed")).join(
        loaded, "nct_id", "full")
    behind = F.col("landed_date").isNotNull() & F.coalesce(F.col("landed_date") > F.col("loaded_date"), F.lit(True))
    state = (F.when(F.col("is_loaded").isNull(), "not_loaded").when(F.col("is_landed").isNull(), "not_landed")
             .when(behind, "outdated").otherwise("current"))
    return both.select("nct_id", state.alias("state"), "landed_date", "loaded_date")
