"""Landing page files: odd elements, empty pages, and the stream giving the same rows."""

from __future__ import annotations

import json
import os
import time

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.compare import spark_rows
from trialstar.sources import pages, storage


def _write(root: str, day: str, run: str, page: int, doc: str) -> None:
    folder = os.path.join(root.replace("file:", ""), day, run)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{page}.json"), "w", encoding="utf-8") as f:
        f.write(doc)


def _pages(spark) -> str:
    # Made-up page files: objects, JSON text, truncated text, empty and missing sections.
    root = storage.new_work_dir(spark, "page-files-test")
    first = {"studies": [
        {"protocolSection": {"identificationModule": {"nctId": "N1"},
                             "designModule": {"enrollmentInfo": {"count": 12}}}},
        {"protocolSection": json.dumps({"identificationModule": {"nctId": "N2"}})},
        {"protocolSection": '{"identificationModule": {"nctId": "N3"'},
        {},
        {"protocolSection": None},
        {"protocolSection": {"identificationModule": {"nctId": ""}}},
        {"protocolSection": {"identificationModule": {"nctId": "N1"},
                             "designModule": {"enrollmentInfo": {"count": 12}}}},
    ], "nextPageToken": "tok-2"}
    _write(root, "2025-10-01", "run-a", 1, json.dumps(first, indent=2))
    _write(root, "2025-10-01", "run-a", 2, json.dumps({"studies": [], "nextPageToken": None}))
    _write(root, "2025-10-02", "run-b", 10, json.dumps(
        {"studies": [{"protocolSection": "null"}, {"protocolSection": "[]"}]}))
    return root


EXPECTED = [
    ("2025-10-01", "run-a", 1, 0, "tok-2", "N1", False),
    ("2025-10-01", "run-a", 1, 1, "tok-2", "N2", True),
    ("2025-10-01", "run-a", 1, 2, "tok-2", None, True),
    ("2025-10-01", "run-a", 1, 3, "tok-2", None, False),
    ("2025-10-01", "run-a", 1, 4, "tok-2", None, False),
    ("2025-10-01", "run-a", 1, 5, "tok-2", "", False),
    ("2025-10-01", "run-a", 1, 6, "tok-2", "N1", False),
    ("2025-10-02", "run-b", 10, 0, None, None, True),
    ("2025-10-02", "run-b", 10, 1, None, None, True),
]


def test_land_pages_rows_and_shards(spark):
    root = _pages(spark)
    out = storage.new_work_dir(spark, "landed-test")
    pages.land_pages(spark, root, out)
    landed = pages.read_landed(spark, out)
    assert spark_rows(pages.landed_summary(landed)) == sorted(
        EXPECTED, key=lambda r: tuple((x is None, str(x)) for x in r))
    shards = [p for p in storage.list_files_recursive(spark, out) if p.endswith(".parquet")]
    assert len(shards) == 2  # the empty page adds no rows and so no shard
    n1 = landed.where("pos = 0 AND page_no = 1").select(
        "studies.protocolSection.designModule.enrollmentInfo.count").first()[0]
    assert n1 == 12


def test_stream_lands_the_same_rows(spark):
    root = _pages(spark)
    batch_out = storage.new_work_dir(spark, "landed-batch")
    stream_out = storage.new_work_dir(spark, "landed-stream")
    pages.land_pages(spark, root, batch_out)
    pages.ingest_pages(spark, root, stream_out, storage.new_work_dir(spark, "ckpt"),
                       max_files_per_trigger=1)
    cols = ["ingest_date", "run_id", "page_no", "pos", "next_page_token", "studies",
            "protocol_json"]
    a = pages.read_landed(spark, batch_out).select(*cols)
    b = pages.read_landed(spark, stream_out).select(*cols)
    assert a.count() == b.count() == len(EXPECTED)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_every_page_lands_once_whatever_its_file_time(spark):
    root, out, checkpoint = (storage.new_work_dir(spark, n) for n in ("late-files", "landed", "ckpt"))

    def page(day: str, number: int, study: str, days_old: int) -> None:
        doc = {"studies": [{"protocolSection": {"identificationModule": {"nctId": study}}}]}
        _write(root, day, "run-a", number, json.dumps(doc))
        at = time.time() - 86_400 * days_old
        os.utime(os.path.join(root.replace("file:", ""), day, "run-a", f"{number}.json"), (at, at))

    def landed():
        return sorted(r.nct_id for r in pages.landed_summary(pages.read_landed(spark, out)).collect())

    page("2025-10-01", 1, "N1", 40)
    page("2025-10-02", 2, "N2", 0)
    pages.ingest_pages(spark, root, out, checkpoint)
    page("2025-10-01", 3, "N3", 90)      # comes late with an old time
    page("2025-10-01", 1, "again", 60)   # taken before, rewritten with another old time
    page("2025-10-02", 2, "again", -1)   # taken before, rewritten now
    pages.ingest_pages(spark, root, out, checkpoint)
    assert landed() == ["N1", "N2", "N3"]
    page("2025-10-03", 4, "N4", 10)
    pages.ingest_pages(spark, root, out, storage.new_work_dir(spark, "ckpt-after-loss"))
    assert landed() == ["N1", "N2", "N3", "N4"]
    assert pages.taken_pages(spark, out).count() == 4


def test_a_run_stopped_before_its_record_lands_no_page_twice(spark, monkeypatch):
    root, out, checkpoint = _pages(spark), storage.new_work_dir(spark, "landed"), storage.new_work_dir(spark, "ckpt")
    write = pages._write_landed

    def stopped(*args) -> None:
        write(*args)
        raise RuntimeError("stopped midway")

    monkeypatch.setattr(pages, "_write_landed", stopped)
    with pytest.raises(Exception, match="stopped midway"):
        pages.ingest_pages(spark, root, out, checkpoint)
    assert pages.read_landed(spark, out).count() == len(EXPECTED)
    monkeypatch.undo()
    pages.ingest_pages(spark, root, out, checkpoint)
    assert pages.read_landed(spark, out).count() == len(EXPECTED)


def test_the_record_of_taken_pages_leaves_the_pages_in_their_tasks(spark):
    task = F.udf(lambda _: str(TaskContext.get().taskAttemptId()), "string")
    files = spark.range(0, 8, 1, 4).select(
        F.lit("2025-10-01").cast("date").alias("_ingest_date"), task("id").alias("_run_id"), F.col("id").cast("int").alias("_page_no"))
    path = f"{storage.new_work_dir(spark, 'taken')}/load=a"
    pages._write_taken(files, path)
    taken = spark.read.parquet(path)
    assert taken.count() == 8
    assert taken.select("run_id").distinct().count() == 4


def test_a_section_is_turned_into_text_once(spark, capsys):
    pages.landed_rows(pages.read_page_files(spark, _pages(spark))).explain()
    assert capsys.readouterr().out.count("StructsToJsonEvaluator") == 1
