"""Normalize landed study records into the nine staging tables.

Each builder takes landed rows (``registry_pages`` or a day of it) and a run
timestamp and returns one typed staging table.  Children are exploded from
every valid landed copy of a study before anything is deduplicated, so a
repeat of a study still contributes its links; entities keep the first row
seen in load order (page, position in page, position in array).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from trialstar.functions import age_years, surrogate_key
from trialstar.operators.dedup import first_wins
from trialstar.sources import schemas
from trialstar.sources.registry import (
    LOAD_ORDER,
    PAGE_COLUMNS,
    is_text_form,
    json_is_object,
    json_is_valid,
    valid_records,
    with_protocol_fields,
)

ELEMENT_ORDER = (*LOAD_ORDER, "elem_pos")

# Staging column <- path under protocolSection, for the wide studies table.
STUDY_FIELDS = {
    "brief_title": "identificationModule.briefTitle",
    "official_title": "identificationModule.officialTitle",
    "acronym": "identificationModule.acronym",
    "org_study_id": "identificationModule.orgStudyIdInfo.id",
    "brief_summary": "descriptionModule.briefSummary",
    "detailed_description": "descriptionModule.detailedDescription",
    "overall_status": "statusModule.overallStatus",
    "status_verified_date": "statusModule.statusVerifiedDate",
    "start_date": "statusModule.startDateStruct.date",
    "start_date_type": "statusModule.startDateStruct.type",
    "completion_date": "statusModule.completionDateStruct.date",
    "completion_date_type": "statusModule.completionDateStruct.type",
    "primary_completion_date": "statusModule.primaryCompletionDateStruct.date",
    "primary_completion_date_type": "statusModule.primaryCompletionDateStruct.type",
    "why_stopped": "statusModule.whyStopped",
    "has_expanded_access": "statusModule.expandedAccessInfo.hasExpandedAccess",
    "source_last_updated_date": "statusModule.lastUpdatePostDateStruct.date",
    "source_last_updated_date_type": "statusModule.lastUpdatePostDateStruct.type",
    "study_type": "designModule.studyType",
    "enrollment_count": "designModule.enrollmentInfo.count",
    "enrollment_type": "designModule.enrollmentInfo.type",
    "allocation": "designModule.designInfo.allocation",
    "intervention_model": "designModule.designInfo.interventionModel",
    "primary_purpose": "designModule.designInfo.primaryPurpose",
    "masking": "designModule.designInfo.maskingInfo.masking",
    "masking_description": "designModule.designInfo.maskingInfo.maskingDescription",
    "patient_registry": "designModule.patientRegistry",
    "target_duration": "designModule.targetDuration",
    "eligibility_criteria": "eligibilityModule.eligibilityCriteria",
    "healthy_volunteers": "eligibilityModule.healthyVolunteers",
    "sex": "eligibilityModule.sex",
    "minimum_age": "eligibilityModule.minimumAge",
    "maximum_age": "eligibilityModule.maximumAge",
    "has_dmc": "oversightModule.oversightHasDmc",
    "is_fda_regulated_drug": "oversightModule.isFdaRegulatedDrug",
    "is_fda_regulated_device": "oversightModule.isFdaRegulatedDevice",
}


CHILD_FIELDS = {
    "lead": "sponsorCollaboratorsModule.leadSponsor",
    "collabs": "sponsorCollaboratorsModule.collaborators",
    "conditions": "conditionsModule.conditions",
    "interventions": "armsInterventionsModule.interventions",
    "locations": "contactsLocationsModule.locations",
}
DECODED = "_decoded"


def decode(pages: DataFrame) -> DataFrame:
    """Valid landed records with every field the nine staging tables use.

    Decode once and pass the result to every builder when all nine tables
    are built from the same rows: JSON text is then parsed once, not nine
    times.
    """
    rows = valid_records(pages, {**STUDY_FIELDS, **CHILD_FIELDS})
    return rows.withColumn(DECODED, F.lit(True))


def _records(pages: DataFrame, fields: dict[str, str]) -> DataFrame:
    if DECODED in pages.columns:
        return pages
    return valid_records(pages, fields)


def _columns(schema: StructType) -> list[str]:
    return schema.fieldNames()


def _staged(rows: DataFrame, run_ts: datetime | Column, schema: StructType, by: Sequence[str]) -> DataFrame:
    """``rows`` stamped with their load time, as the staging table's columns after ``by``."""
    stamp = run_ts if isinstance(run_ts, Column) else F.lit(run_ts)
    stamped = rows.withColumn("etl_created_at", stamp.cast("timestamp"))
    return stamped.select(*by, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# ---------------------------------------------------------------- record checks

def valid_studies(pages: DataFrame) -> DataFrame:
    """Landed rows that are usable study records, with their study key."""
    rows = valid_records(pages)
    return rows.select(*PAGE_COLUMNS, "nct_id", surrogate_key("nct_id").alias("study_key"))


def reject_records(pages: DataFrame) -> DataFrame:
    """Landed rows that cannot be loaded, with the reason for each.

    ``unparsable``: no struct and the text is NULL, empty or malformed JSON;
    ``not_object``: valid JSON that is not an object; ``missing_id``: an
    object whose ``identificationModule.nctId`` is absent, NULL or empty.
    """
    withid = with_protocol_fields(pages, {"nct_id": "identificationModule.nctId"})
    text = F.col("protocol_json")
    reason = (
        F.when(F.coalesce(F.col("nct_id") != "", F.lit(False)), F.lit(None))
        .when(~is_text_form(), F.lit("missing_id"))
        .when(json_is_object(text), F.lit("missing_id"))
        .when(json_is_valid(text), F.lit("not_object"))
        .otherwise(F.lit("unparsable"))
    )
    return (
        withid.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*PAGE_COLUMNS, "reason")
    )


def decode_summary(pages: DataFrame) -> DataFrame:
    """Per ingest date: rows, rows per storage form, and text rows that do not parse."""
    text_row = is_text_form()
    return pages.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~text_row).alias("n_struct"),
        F.count_if(text_row).alias("n_text"),
        F.count_if(text_row & ~F.coalesce(json_is_object("protocol_json"), F.lit(False)))
        .alias("n_unparsable"),
    )


# ---------------------------------------------------------------- staging tables

def normalize_studies(pages: DataFrame, run_ts: datetime | Column, by: Sequence[str] = ()) -> DataFrame:
    """One wide row per distinct ``nct_id``: the first valid landed row wins whole."""
    rows = _records(pages, STUDY_FIELDS)
    rows = rows.withColumns(
        {
            "study_key": surrogate_key("nct_id"),
            "minimum_age_years": age_years("minimum_age"),
            "maximum_age_years": age_years("maximum_age"),
        }
    )
    values = [c for c in _columns(schemas.STUDIES) if c != "etl_created_at"]
    first = first_wins(rows, [*by, "nct_id"], LOAD_ORDER, [*by, *values])
    return _staged(first, run_ts, schemas.STUDIES, by)


_ROLE_ELEMENT = StructType(
    [StructField("name", StringType()), StructField("class", StringType()),
     StructField("role", StringType())]
)


def sponsor_rows(pages: DataFrame) -> DataFrame:
    """Exploded sponsor mentions: the named lead, then its named collaborators.

    Collaborators are read only when the lead has a name; NULL elements and
    empty names give no row.  ``elem_pos`` 0 is the lead.
    """
    rows = _records(pages, {"lead": CHILD_FIELDS["lead"], "collabs": CHILD_FIELDS["collabs"]})
    lead = F.struct(
        F.col("lead.name").alias("name"), F.col("lead.class").alias("class"),
        F.lit("lead").alias("role"),
    )
    collabs = F.transform(
        F.coalesce(F.col("collabs"), F.array().cast(ArrayType(schemas.PROTOCOL[
            "sponsorCollaboratorsModule"].dataType["collaborators"].dataType.elementType))),
        lambda c: F.struct(c["name"].alias("name"), c["class"].alias("class"),
                           F.lit("collab").alias("role")),
    )
    mentions = F.when(F.col("lead.name") != "", F.concat(F.array(lead), collabs))
    return (
        rows.select(*LOAD_ORDER, "nct_id", F.posexplode(mentions).alias("elem_pos", "s"))
        .where(F.col("s.name") != "")
        .select(
            *ELEMENT_ORDER,
            surrogate_key("nct_id").alias("study_key"),
            F.col("s.name").alias("sponsor_name"),
            F.col("s.class").alias("sponsor_class"),
            F.col("s.role").alias("role"),
        )
        .withColumn("sponsor_key", surrogate_key("sponsor_name"))
    )


def normalize_sponsors(pages: DataFrame, run_ts: datetime | Column, by: Sequence[str] = ()) -> DataFrame:
    """One row per sponsor name; name and class from its first mention."""
    first = first_wins(sponsor_rows(pages), [*by, "sponsor_key"], ELEMENT_ORDER,
                       [*by, "sponsor_key", "sponsor_name", "sponsor_class"])
    return _staged(first, run_ts, schemas.SPONSORS, by)


def normalize_study_sponsors(pages: DataFrame, run_ts: datetime | Column, by: Sequence[str] = ()) -> DataFrame:
    """One link per study, sponsor and role (a lead that also collaborates gives two)."""
    links = (
        sponsor_rows(pages)
        .select(*by, "study_key", "sponsor_key", "role")
        .withColumn("study_sponsor_key", surrogate_key("study_key", "sponsor_key", "role"))
        .dropDuplicates([*by, "study_sponsor_key"])
        .withColumns({"is_lead": F.col("role") == "lead", "is_collaborator": F.col("role") != "lead"})
    )
    return _staged(links, run_ts, schemas.STUDY_SPONSORS, by)


def condition_rows(pages: DataFrame) -> DataFrame:
    """Exploded non-empty condition texts, exactly as given."""
    rows = _records(pages, {"conditions": CHILD_FIELDS["conditions"]})
    return (
        rows.select(*LOAD_ORDER, "nct_id", F.posexplode("conditions").alias("elem_pos", "condition_name"))
        .where(F.col("condition_name") != "")
        .select(
            *ELEMENT_ORDER,
            surrogate_key("nct_id").alias("study_key"),
            "condition_name",
            surrogate_key("condition_name").alias("condition_key"),
        )
    )


def normalize_conditions(pages: DataFrame, run_ts: datetime | Column, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct condition text."""
    first = first_wins(condition_rows(pages), [*by, "condition_key"], ELEMENT_ORDER,
                       [*by, "condition_key", "condition_name"])
    return _staged(first, run_ts, schemas.CONDITIONS, by)


def normalize_study_conditions(pages: DataFrame, run_ts: datetime | Column, by: Sequence[str] = ()) -> DataFrame:
    """One link per study and distinct condition text."""
    links = (
        condition_rows(pages)
        .select(*by, "study_key", "condition_key")
        .withColumn("study_condition_key", surrogate_key("study_key", "condition_key"))
        .dropDuplicates([*by, "study_condition_key"])
    )
    return _staged(links, run_ts, schemas.STUDY_CONDITIONS, by)


def intervention_rows(pages: DataFrame) -> DataFrame:
    """Exploded interventions with a non-empty name; the type may be NULL."""
    rows = _records(pages, {"interventions": CHILD_FIELDS["interventions"]})
    return (
        rows.select(*LOAD_ORDER, "nct_id", F.posexplode("interventions").alias("elem_pos", "i"))
        .where(F.col("i.name") != "")
        .select(
            *ELEMENT_ORDER,
            surrogate_key("nct_id").alias("study_key"),
            F.col("i.type").alias("intervention_type"),
            F.col("i.name").alias("intervention_name"),
            F.col("i.description").alias("intervention_description"),
        )
        .withColumn("intervention_key", surrogate_key("intervention_type", "intervention_name"))
    )


def normalize_interventions(pages: DataFrame, run_ts: datetime | Column, by: Sequence[str] = ()) -> DataFrame:
    """One row per intervention type and name; the first description wins."""
    first = first_wins(
        intervention_rows(pages), [*by, "intervention_key"], ELEMENT_ORDER,
        [*by, "intervention_key", "intervention_type", "intervention_name", "intervention_description"],
    )
    return _staged(first, run_ts, schemas.INTERVENTIONS, by)


def normalize_study_interventions(pages: DataFrame, run_ts: datetime | Column, by: Sequence[str] = ()) -> DataFrame:
    """One link per study and distinct intervention."""
    links = (
        intervention_rows(pages)
        .select(*by, "study_key", "intervention_key")
        .withColumn("study_intervention_key", surrogate_key("study_key", "intervention_key"))
        .dropDuplicates([*by, "study_intervention_key"])
    )
    return _staged(links, run_ts, schemas.STUDY_INTERVENTIONS, by)


def site_rows(pages: DataFrame) -> DataFrame:
    """Exploded locations that name a facility or a city."""
    rows = _records(pages, {"locations": CHILD_FIELDS["locations"]})
    return (
        rows.select(*LOAD_ORDER, "nct_id", F.posexplode("locations").alias("elem_pos", "l"))
        .where((F.col("l.facility") != "") | (F.col("l.city") != ""))
        .select(
            *ELEMENT_ORDER,
            surrogate_key("nct_id").alias("study_key"),
            F.col("l.facility").alias("facility_name"),
            F.col("l.city").alias("city"),
            F.col("l.state").alias("state"),
            F.col("l.zip").alias("zip"),
            F.col("l.country").alias("country"),
            F.col("l.geoPoint.lat").alias("latitude"),
            F.col("l.geoPoint.lon").alias("longitude"),
        )
        .withColumn("site_key", surrogate_key("facility_name", "city", "country"))
    )


def normalize_sites(pages: DataFrame, run_ts: datetime | Column, by: Sequence[str] = ()) -> DataFrame:
    """One row per facility, city and country; address and coordinates of the first mention."""
    first = first_wins(
        site_rows(pages), [*by, "site_key"], ELEMENT_ORDER,
        [*by, "site_key", "facility_name", "city", "state", "zip", "country", "latitude", "longitude"],
    )
    return _staged(first, run_ts, schemas.SITES, by)


def normalize_study_sites(pages: DataFrame, run_ts: datetime | Column, by: Sequence[str] = ()) -> DataFrame:
    """One link per study and distinct site."""
    links = (
        site_rows(pages)
        .select(*by, "study_key", "site_key")
        .withColumn("study_site_key", surrogate_key("study_key", "site_key"))
        .dropDuplicates([*by, "study_site_key"])
    )
    return _staged(links, run_ts, schemas.STUDY_SITES, by)


# Builders of the nine staging tables, entities before links.
BUILDERS = {
    "studies": normalize_studies,
    "sponsors": normalize_sponsors,
    "conditions": normalize_conditions,
    "interventions": normalize_interventions,
    "sites": normalize_sites,
    "study_sponsors": normalize_study_sponsors,
    "study_conditions": normalize_study_conditions,
    "study_interventions": normalize_study_interventions,
    "study_sites": normalize_study_sites,
}


def normalize(pages: DataFrame, run_ts: datetime | Column, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """All nine staging tables from one set of landed rows.

    With ``by``, page columns such as ``ingest_date``, every group of rows that share
    them is normalized as if it were alone, and its staging rows carry them first.
    """
    return {name: build(pages, run_ts, by) for name, build in BUILDERS.items()}
