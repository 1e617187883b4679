"""Restore studies and entities that links refer to, though no dimension holds them.

A load can lose parent rows while its links survive.  The landed records still
hold these parents, so they are normalized again and appended to staging as a
batch of their own, which the next model run takes like any other.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialstar.plans import normalize
from trialstar.plans.marts import ENTITY_KEYS, LINKS, Staging
from trialstar.sources import storage
from trialstar.sources.staging import COMMITTED, committed
from trialstar.sources.tables import RUNNING, StagingStore

#: Staging table of each entity and the column that names it.
ENTITIES = {
    "study": ("studies", "nct_id"),
    "sponsor": ("sponsors", "sponsor_name"),
    "condition": ("conditions", "condition_name"),
    "intervention": ("interventions", "intervention_name"),
    "site": ("sites", "facility_name"),
}


def missing_parents(staging: Staging) -> DataFrame:
    """``(entity, entity_key, n_links)``: keys in the link facts without a committed row of their own."""
    sides = []
    for kind, link in LINKS.items():
        fact = staging.fact(kind)
        sides += [fact.select(F.lit("study").alias("entity"), F.col("study_key").alias("entity_key")),
                  fact.select(F.lit(kind).alias("entity"), F.col(link.entity_key).alias("entity_key"))]
    named = reduce(DataFrame.unionByName, sides).groupBy("entity", "entity_key").agg(
        F.count(F.lit(1)).alias("n_links"))
    held = [committed(staging.tables[table].select(ENTITY_KEYS[table], "batch_id"), staging.batches)
            .select(F.lit(entity).alias("entity"), F.col(ENTITY_KEYS[table]).alias("entity_key"))
            for entity, (table, _) in ENTITIES.items()]
    return named.join(reduce(DataFrame.unionByName, held), ["entity", "entity_key"], "left_anti")


def restore_missing_parents(pages: DataFrame, store: StagingStore, batch_id: int, run_ts: datetime) -> DataFrame:
    """Append the missing parents that ``pages`` still hold as batch ``batch_id``; all that were missing.

    One row per missing parent with its links, whether it was restored, and its name.
    """
    storage.ensure_checkpoint_root(store.spark)
    missing = missing_parents(store.staging()).checkpoint()
    started = datetime.now(timezone.utc)
    log = lambda ended, status: store.record(batch_id, "landed", started, ended, status, 1)
    log(None, RUNNING)
    found = {}
    for entity, (table, _) in ENTITIES.items():
        wanted = missing.where(F.col("entity") == entity).select(F.col("entity_key").alias(ENTITY_KEYS[table]))
        found[table] = normalize.BUILDERS[table](pages, run_ts).join(wanted, ENTITY_KEYS[table], "left_semi")
    store.write_batch(found, batch_id)
    log(datetime.now(timezone.utc), COMMITTED)
    restored = [store.own(table).where(F.col("batch_id") == batch_id).select(
        F.lit(entity).alias("entity"), F.col(ENTITY_KEYS[table]).alias("entity_key"), F.col(name).alias("name"),
        F.lit(True).alias("found")) for entity, (table, name) in ENTITIES.items()]
    return missing.join(reduce(DataFrame.unionByName, restored), ["entity", "entity_key"], "left").select(
        "entity", "entity_key", "n_links", F.coalesce("found", F.lit(False)).alias("is_restored"), "name")
