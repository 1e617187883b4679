"""Amendments and field profiles of landed records made up for the test."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

from trialstar.plans import profile
from trialstar.sources.schemas import REGISTRY_PAGES


def _pages(spark, records):
    """Landed rows from ``(ingest day, record)``; later rows were fetched later."""
    start = datetime(2025, 10, 1)
    return spark.createDataFrame(
        [(date(2025, 10, day), "run", n, 0, start + timedelta(hours=n), None, None, json.dumps(record))
         for n, (day, record) in enumerate(records, 1)], REGISTRY_PAGES)


def _record(updated, status="RECRUITING", count=None, **modules):
    return {"identificationModule": {"nctId": "N1"}, "designModule": {"enrollmentInfo": {"count": count}},
            "statusModule": {"overallStatus": status, "lastUpdatePostDateStruct": {"date": updated}}, **modules}


def test_a_field_is_lost_once_no_record_fills_it(spark):
    named = {"conditionsModule": {"conditions": ["", "x", "x", None]}}
    pages = _pages(spark, [(1, _record("2025-01-01", count=5)), (2, _record("2025-01-01", **named)),
                           (2, _record("2025-01-02", **named)), (3, _record(" ", count=0))])
    got = {(r.ingest_date.day, r.field): tuple(r)[2:] for r in profile.profile_fields(pages.union(pages)).collect()}
    assert len(got) == 3 * len(profile.leaves(REGISTRY_PAGES["studies"].dataType["protocolSection"].dataType))
    count, names = "designModule.enrollmentInfo.count", "conditionsModule.conditions"
    assert [got[day, count] for day in (1, 2, 3)] == [(1, 1, 1, False), (2, 0, 0, True), (1, 1, 1, False)]
    assert [got[day, names] for day in (1, 2, 3)] == [(1, 0, 0, False), (2, 2, 1, False), (1, 0, 0, True)]
    assert got[3, "statusModule.lastUpdatePostDateStruct.date"] == (1, 1, 1, False)
