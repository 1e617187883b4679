"""Declared schemas of the landed records, the staging tables and the marts.

Reading with a declared schema (rather than inferring one per file) keeps
shards that were written with different field sets readable together: absent
nested fields read as NULL and unknown ones are ignored.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

S, B, L, I, D = StringType(), BooleanType(), LongType(), IntegerType(), DoubleType()


def _struct(**fields: DataType) -> StructType:
    return StructType([StructField(k, v, True) for k, v in fields.items()])


def _date_struct() -> StructType:
    return _struct(date=S, type=S)


def protocol_schema(count_type: DataType = L) -> StructType:
    """The ``protocolSection`` of a study record, limited to the fields we load.

    ``count_type`` is the type of ``enrollmentInfo.count``: BIGINT in shards,
    STRING when parsing JSON text, where counts may be written as ``120.0``.
    """
    return _struct(
        identificationModule=_struct(
            nctId=S, briefTitle=S, officialTitle=S, acronym=S, orgStudyIdInfo=_struct(id=S)
        ),
        descriptionModule=_struct(briefSummary=S, detailedDescription=S),
        statusModule=_struct(
            overallStatus=S,
            statusVerifiedDate=S,
            whyStopped=S,
            startDateStruct=_date_struct(),
            completionDateStruct=_date_struct(),
            primaryCompletionDateStruct=_date_struct(),
            lastUpdatePostDateStruct=_date_struct(),
            expandedAccessInfo=_struct(hasExpandedAccess=B),
        ),
        designModule=_struct(
            studyType=S,
            patientRegistry=B,
            targetDuration=S,
            enrollmentInfo=_struct(count=count_type, type=S),
            designInfo=_struct(
                allocation=S,
                interventionModel=S,
                primaryPurpose=S,
                maskingInfo=_struct(masking=S, maskingDescription=S),
            ),
        ),
        eligibilityModule=_struct(
            eligibilityCriteria=S, healthyVolunteers=B, sex=S, minimumAge=S, maximumAge=S
        ),
        oversightModule=_struct(oversightHasDmc=B, isFdaRegulatedDrug=B, isFdaRegulatedDevice=B),
        sponsorCollaboratorsModule=_struct(
            leadSponsor=_struct(name=S, **{"class": S}),
            collaborators=ArrayType(_struct(name=S, **{"class": S}), True),
        ),
        conditionsModule=_struct(conditions=ArrayType(S, True)),
        armsInterventionsModule=_struct(
            interventions=ArrayType(_struct(type=S, name=S, description=S), True)
        ),
        contactsLocationsModule=_struct(
            locations=ArrayType(
                _struct(
                    facility=S, city=S, state=S, zip=S, country=S, geoPoint=_struct(lat=D, lon=D)
                ),
                True,
            )
        ),
    )


PROTOCOL = protocol_schema()
PROTOCOL_TEXT = protocol_schema(S)

# A landed shard: one row per study element of a fetched page.
REGISTRY_PAGES = StructType(
    [
        StructField("ingest_date", DateType(), True),
        StructField("run_id", S, True),
        StructField("page_no", I, True),
        StructField("pos", I, True),
        StructField("fetched_at", TimestampType(), True),
        StructField("next_page_token", S, True),
        StructField("studies", _struct(protocolSection=PROTOCOL), True),
        StructField("protocol_json", S, True),
    ]
)

# A fetched page file.  ``protocolSection`` is read as a VARIANT so that a
# section given as an object and one given as a JSON string are both kept,
# and the two forms stay apart.
PAGE_FILE = StructType(
    [
        StructField("studies", ArrayType(_struct(protocolSection=VariantType()), True), True),
        StructField("nextPageToken", S, True),
    ]
)

_AUDIT = [StructField("etl_created_at", TimestampType(), True)]


def _table(cols: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols] + _AUDIT)


STUDIES = _table(
    [
        ("study_key", S), ("nct_id", S), ("brief_title", S), ("official_title", S),
        ("acronym", S), ("org_study_id", S), ("brief_summary", S), ("detailed_description", S),
        ("overall_status", S), ("status_verified_date", S), ("start_date", S),
        ("start_date_type", S), ("completion_date", S), ("completion_date_type", S),
        ("primary_completion_date", S), ("primary_completion_date_type", S), ("why_stopped", S),
        ("has_expanded_access", B), ("source_last_updated_date", S),
        ("source_last_updated_date_type", S), ("study_type", S), ("enrollment_count", L),
        ("enrollment_type", S), ("allocation", S), ("intervention_model", S),
        ("primary_purpose", S), ("masking", S), ("masking_description", S),
        ("patient_registry", B), ("target_duration", S), ("eligibility_criteria", S),
        ("healthy_volunteers", B), ("sex", S), ("minimum_age_years", I),
        ("maximum_age_years", I), ("has_dmc", B), ("is_fda_regulated_drug", B),
        ("is_fda_regulated_device", B),
    ]
)
SPONSORS = _table([("sponsor_key", S), ("sponsor_name", S), ("sponsor_class", S)])
CONDITIONS = _table([("condition_key", S), ("condition_name", S)])
INTERVENTIONS = _table(
    [("intervention_key", S), ("intervention_type", S), ("intervention_name", S),
     ("intervention_description", S)]
)
SITES = _table(
    [("site_key", S), ("facility_name", S), ("city", S), ("state", S), ("zip", S),
     ("country", S), ("latitude", D), ("longitude", D)]
)
STUDY_SPONSORS = _table(
    [("study_sponsor_key", S), ("study_key", S), ("sponsor_key", S), ("is_lead", B),
     ("is_collaborator", B)]
)
STUDY_CONDITIONS = _table([("study_condition_key", S), ("study_key", S), ("condition_key", S)])
STUDY_INTERVENTIONS = _table(
    [("study_intervention_key", S), ("study_key", S), ("intervention_key", S)]
)
STUDY_SITES = _table([("study_site_key", S), ("study_key", S), ("site_key", S)])

# Staging tables by their short name, entities before links (load order).
STAGING = {
    "studies": STUDIES,
    "sponsors": SPONSORS,
    "conditions": CONDITIONS,
    "interventions": INTERVENTIONS,
    "sites": SITES,
    "study_sponsors": STUDY_SPONSORS,
    "study_conditions": STUDY_CONDITIONS,
    "study_interventions": STUDY_INTERVENTIONS,
    "study_sites": STUDY_SITES,
}
ENTITY_TABLES = ("studies", "sponsors", "conditions", "interventions", "sites")
LINK_TABLES = ("study_sponsors", "study_conditions", "study_interventions", "study_sites")


def staged(schema: StructType) -> StructType:
    """A staging schema plus its ``batch_id`` partition column."""
    return StructType(list(schema.fields) + [StructField("batch_id", L, True)])


LOAD_BATCHES = StructType(
    [
        StructField("batch_id", L, True),
        StructField("source_folder", S, True),
        StructField("started_at", TimestampType(), True),
        StructField("finished_at", TimestampType(), True),
        StructField("status", S, True),
        StructField("attempts", I, True),
    ]
)

SNAPSHOT = StructType(
    [
        StructField("snapshot_key", S, True),
        StructField("snapshot_date_key", I, True),
        StructField("study_key", S, True),
        StructField("overall_status", S, True),
        StructField("enrollment_count", L, True),
        StructField("num_sponsors", L, True),
        StructField("num_conditions", L, True),
        StructField("num_interventions", L, True),
        StructField("num_sites", L, True),
        StructField("is_active", B, True),
        StructField("created_at", TimestampType(), True),
    ]
)


def prune(schema: StructType, paths: list[str]) -> StructType:
    """The sub-schema of ``schema`` that holds only the given dotted paths."""
    tree: dict = {}
    for p in paths:
        node = tree
        for part in p.split("."):
            node = node.setdefault(part, {})

    def build(st: StructType, node: dict) -> StructType:
        fields = []
        for f in st.fields:
            if f.name not in node:
                continue
            sub = node[f.name]
            if sub and isinstance(f.dataType, StructType):
                fields.append(StructField(f.name, build(f.dataType, sub), True))
            else:
                fields.append(f)
        return StructType(fields)

    return build(schema, tree)
