"""Studies put together again: nested documents, and their eligibility text as single criteria."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trialstar.functions import is_active
from trialstar.plans.marts import LINKS

DOCUMENT_COLUMNS = ["nct_id", "brief_title", "overall_status", "study_type"]
#: Per link: the list's name and the fields of its elements, from the entity's dimension.
LISTS = {
    "sponsor": ("sponsors", {"name": "sponsor_name", "class": "sponsor_class"}),
    "condition": ("conditions", {"name": "condition_name"}),
    "intervention": ("interventions", {"type": "intervention_type", "name": "intervention_name"}),
    "site": ("sites", {"facility": "facility_name", "city": "city", "country": "country"}),
}


def _entity_list(fact: DataFrame, dimension: DataFrame, kind: str) -> DataFrame:
    """Per study: its linked entities that have a dimension row, sorted by key and role."""
    name, fields = LISTS[kind]
    key = LINKS[kind].entity_key
    role = [F.when(F.col("is_lead"), "lead").otherwise("collab").alias("role")] if kind == "sponsor" else []
    element = F.struct(F.col(key).alias("key"), *role, *[F.col(c).alias(f) for f, c in fields.items()])
    return (fact.drop("etl_created_at").join(dimension.select(key, *fields.values()), key)
            .groupBy("study_key").agg(F.sort_array(F.collect_list(element)).alias(name)))


def study_documents(studies: DataFrame, facts: dict[str, DataFrame], dimensions: dict[str, DataFrame]) -> DataFrame:
    """One nested row per study with its sponsors, conditions, interventions and sites.

    ``studies`` holds ``study_key`` and ``DOCUMENT_COLUMNS``.  Every list is built by an
    aggregation of its own, so the lists of a study never multiply each other, and all
    are joined on the study key by which they are partitioned already.  A study without
    such links has an empty list.
    """
    out = studies.select("study_key", *DOCUMENT_COLUMNS, is_active("overall_status").alias("is_active"))
    for kind, (name, _) in LISTS.items():
        found = _entity_list(facts[kind], dimensions[LINKS[kind].dimension], kind)
        kind_of_list = ArrayType(found.schema[name].dataType.elementType)
        out = out.join(found, "study_key", "left").withColumn(
            name, F.coalesce(name, F.array().cast(kind_of_list)))
    return out


_HEADING = r"(?i)^(inclusion|exclusion) criteria:?\z"


def criteria_items(studies: DataFrame) -> DataFrame:
    """Each study's ``eligibility_criteria`` as single criteria under their headings.

    Lines lose asterisks and white space at the start and white space at the end.  An
    ``Inclusion criteria`` or ``Exclusion criteria`` line gives no row of its own, and
    sets the kind of the lines that follow it.
    """
    line = F.regexp_replace(F.regexp_replace("line", r"^[\s*]+", ""), r"\s+\z", "")
    lines = studies.select("study_key", F.posexplode(F.split("eligibility_criteria", "\n")).alias("at", "line"))
    heading = F.lower(F.nullif(F.regexp_extract("criterion", _HEADING, 1), F.lit("")))
    in_order = Window.partitionBy("study_key").orderBy("at")
    marked = lines.select("study_key", "at", line.alias("criterion")).where("criterion != ''").withColumn(
        "heading", heading).withColumn("kind", F.last("heading", ignorenulls=True).over(in_order))
    return marked.where("heading is null").select(
        "study_key", F.row_number().over(in_order).alias("item_no"), "kind", "criterion")
