"""Golden edge cases: key and scalar vectors, and five hand-built records end to end.

The study records below are made up for the test; they hold the awkward
cases the feed has: a repeated study, a record without id, a lead without a
name, repeated and case-variant conditions, untyped interventions and sites
that share a key.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from trialstar.functions import (
    age_group,
    age_years,
    enrollment_category,
    month_start,
    snapshot_key,
    surrogate_key,
)
from trialstar.operators import quality as q
from trialstar.plans import marts, normalize
from trialstar.plans.quality import RULES
from trialstar.sources import schemas

RUN_TS = datetime(2025, 10, 8, 6, 0, tzinfo=timezone.utc)

RECORDS = [
    {"identificationModule": {"nctId": "NCT00000001", "briefTitle": "One"},
     "statusModule": {"overallStatus": "RECRUITING", "startDateStruct": {"date": "2020-03"},
                      "completionDateStruct": {"date": "2022-06-15"}},
     "designModule": {"enrollmentInfo": {"count": 1000}},
     "eligibilityModule": {"minimumAge": "18 Years", "maximumAge": "64 Years"},
     "sponsorCollaboratorsModule": {
         "leadSponsor": {"name": "Acme", "class": "INDUSTRY"},
         "collaborators": [{"name": "Acme", "class": "OTHER"}, {"name": "Uni", "class": "OTHER"},
                           {"name": "Uni", "class": "NIH"}, {"name": ""}]},
     "conditionsModule": {"conditions": ["Asthma", "Asthma", "asthma", ""]},
     "armsInterventionsModule": {"interventions": [
         {"type": "DRUG", "name": "Aspirin", "description": "first"}, {"name": "Aspirin"},
         {"type": "DRUG"}]},
     "contactsLocationsModule": {"locations": [
         {"facility": "Hôpital Nord", "city": "Lyon", "country": "France",
          "geoPoint": {"lat": 45.75, "lon": 4.85}},
         {"city": "Lyon", "country": "France"}, {"facility": "Lyon", "country": "France"},
         {"country": "France"}]}},
    {"identificationModule": {"nctId": "NCT00000002", "briefTitle": "Two"},
     "statusModule": {"overallStatus": "COMPLETED"},
     "designModule": {"enrollmentInfo": {"count": 100}},
     "eligibilityModule": {"minimumAge": "6 Months", "maximumAge": "17 Years"},
     "sponsorCollaboratorsModule": {"leadSponsor": {"class": "NIH"},
                                    "collaborators": [{"name": "Ghost"}]},
     "conditionsModule": {"conditions": []},
     "armsInterventionsModule": {"interventions": [
         {"type": "DRUG", "name": "Aspirin", "description": "second"}]}},
    {"identificationModule": {"briefTitle": "No id"}, "conditionsModule": {"conditions": ["Orphan"]}},
    {"identificationModule": {"nctId": "NCT00000001", "briefTitle": "One again"},
     "statusModule": {"overallStatus": "TERMINATED"},
     "sponsorCollaboratorsModule": {"leadSponsor": {"name": "Acme", "class": "NIH"}},
     "conditionsModule": {"conditions": ["COPD"]}},
    {"identificationModule": {"nctId": "NCT00000003", "briefTitle": "Three"},
     "designModule": {"enrollmentInfo": {"count": 0}},
     "eligibilityModule": {"minimumAge": "65 Years", "maximumAge": "N/A"},
     "sponsorCollaboratorsModule": {"leadSponsor": {"name": "Lab", "class": "UNKNOWN"}}},
]
# Page and position of each record: three on page 1, two on page 2.
PLACES = [(1, 0), (1, 1), (1, 2), (2, 0), (2, 1)]


def _pages(spark, as_text: bool, records=RECORDS):
    rows = [(date(2025, 10, 8), "run-1", page, pos, datetime(2025, 10, 8, 1, 0), None,
             json.dumps(rec)) for (page, pos), rec in zip(PLACES, records)]
    raw = spark.createDataFrame(
        rows, "ingest_date DATE, run_id STRING, page_no INT, pos INT, fetched_at TIMESTAMP, "
              "next_page_token STRING, text STRING")
    if as_text:
        studies = F.lit(None).cast(schemas.REGISTRY_PAGES["studies"].dataType)
        text = F.col("text")
    else:
        studies = F.struct(F.from_json("text", schemas.PROTOCOL).alias("protocolSection"))
        text = F.lit(None).cast("string")
    return raw.select("ingest_date", "run_id", "page_no", "pos", "fetched_at", "next_page_token",
                      studies.alias("studies"), text.alias("protocol_json"))


@pytest.fixture(scope="module", params=["struct", "text"])
def staged(request, spark):
    tables = normalize.normalize(_pages(spark, request.param == "text"), RUN_TS)
    tables = {n: df.withColumn("batch_id", F.lit(1).cast("bigint")) for n, df in tables.items()}
    log = spark.createDataFrame([(1, "landed/2025-10-08", RUN_TS, RUN_TS, "SUCCESS", 1)],
                                schemas.LOAD_BATCHES)
    return marts.Staging(tables, log)


def test_staging_row_counts(staged):
    counts = {n: df.count() for n, df in staged.tables.items()}
    assert counts == {"studies": 3, "sponsors": 3, "study_sponsors": 4, "conditions": 3,
                      "study_conditions": 3, "interventions": 2, "study_interventions": 3,
                      "sites": 2, "study_sites": 2}


def test_first_seen_attributes_win(staged):
    sponsors = {r["sponsor_name"]: r["sponsor_class"] for r in staged.tables["sponsors"].collect()}
    assert sponsors == {"Acme": "INDUSTRY", "Uni": "OTHER", "Lab": "UNKNOWN"}
    drug = staged.tables["interventions"].where(F.col("intervention_type") == "DRUG").first()
    assert drug["intervention_description"] == "first"
    names = sorted(r[0] for r in staged.tables["conditions"].select("condition_name").collect())
    assert names == ["Asthma", "COPD", "asthma"]
    study = staged.tables["studies"].where(F.col("nct_id") == "NCT00000001").first()
    assert study["brief_title"] == "One"


def test_study_dimension_and_snapshot(staged):
    dim = {r["nct_id"]: r for r in staged.dim_studies(RUN_TS).collect()}
    got = {k: (r["is_active"], r["enrollment_category"], r["age_group"]) for k, r in dim.items()}
    assert got == {"NCT00000001": (True, "Large", "Adults"),
                   "NCT00000002": (False, "Medium", "Pediatric"),
                   "NCT00000003": (False, "Unknown", "Seniors")}
    assert dim["NCT00000001"]["start_date_parsed"] == date(2020, 3, 1)
    assert dim["NCT00000001"]["completion_date_parsed"] is None
    snap = staged.snapshot(date(2025, 10, 8), RUN_TS).collect()
    by_key = {r["study_key"]: r for r in snap}
    keys = {r["nct_id"]: r["study_key"] for r in dim.values()}
    counts = {n: tuple(by_key[keys[n]][c] for c in
                       ("num_sponsors", "num_conditions", "num_interventions", "num_sites"))
              for n in keys}
    assert counts == {"NCT00000001": (3, 3, 2, 2), "NCT00000002": (0, 0, 1, 0),
                      "NCT00000003": (1, 0, 0, 0)}


def test_exactly_three_checks_fail(spark, staged):
    models = staged.dimensions(RUN_TS)
    for kind, link in marts.LINKS.items():
        models[link.fact] = staged.fact(kind)
    report = q.quality_report(spark, models, RULES).where(F.col("failures") > 0)
    got = sorted((r["check"], r["column_name"], r["failures"]) for r in report.collect())
    assert got == [("accepted_values", "sponsor_class", 1), ("not_null", "intervention_type", 1),
                   ("not_null", "overall_status", 1)]


KEY_VECTORS = [
    (["NCT00000001"], "11c9f43908e5ecb1"),
    (["Acme"], "79d894520f4f94c2"),
    (["11c9f43908e5ecb1", "79d894520f4f94c2", "lead"], "b51a0b1bb54c351a"),
    (["11c9f43908e5ecb1", "79d894520f4f94c2", "collab"], "e9fb5e10fe39df6e"),
    (["DRUG", "Aspirin"], "7ba3c77cf91feaf4"),
    ([None, "Aspirin"], "c40028495dee2207"),
    (["", "Aspirin"], "b0aaca1a4e4f13b2"),
    (["Hôpital Nord", "Lyon", "France"], "51bf37e68a3ca1b9"),
    ([None, "Lyon", "France"], "d53e3a72e21c35bf"),
    (["Lyon", None, "France"], "d53e3a72e21c35bf"),
]


@pytest.mark.parametrize("parts,key", KEY_VECTORS)
def test_surrogate_key_vectors(spark, parts, key):
    cols = [F.lit(p).cast("string") for p in parts]
    assert spark.range(1).select(surrogate_key(*cols)).first()[0] == key


def test_snapshot_key_vector(spark):
    got = spark.range(1).select(
        snapshot_key(F.lit(date(2025, 10, 8)), F.lit("11c9f43908e5ecb1"))).first()[0]
    assert got == "156dc7a7c2b921bd156c2d0a541b0eb0"


def _one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr("v")).first()[0]


@pytest.mark.parametrize("text,years", [
    ("18 Years", 18), ("6 Months", 6), ("0 Days", 0), ("-5 Years", -5), ("1.5 Years", None),
    ("18Years", None), ("N/A", None), ("", None), (None, None)])
def test_age_years(spark, text, years):
    assert _one(spark, age_years, text, "STRING") == years


@pytest.mark.parametrize("text,day", [
    ("2020-03", date(2020, 3, 1)), ("2020-03-15", None), ("2020", None), ("2020-13", None),
    ("2020-03\n", None), (None, None)])
def test_month_start(spark, text, day):
    assert _one(spark, month_start, text, "STRING") == day


@pytest.mark.parametrize("count,band", [
    (None, "Unknown"), (-1, "Unknown"), (0, "Unknown"), (1, "Small"), (99, "Small"),
    (100, "Medium"), (999, "Medium"), (1000, "Large")])
def test_enrollment_category(spark, count, band):
    assert _one(spark, enrollment_category, count, "BIGINT") == band


@pytest.mark.parametrize("lo,hi,group", [
    (65, None, "Seniors"), (64, 90, "Adults"), (18, 17, "Adults"), (None, 17, "Pediatric"),
    (17, 18, "All Ages"), (None, None, "All Ages")])
def test_age_group(spark, lo, hi, group):
    df = spark.createDataFrame([(lo, hi)], "lo INT, hi INT")
    assert df.select(age_group("lo", "hi")).first()[0] == group
