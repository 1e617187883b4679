"""Sponsor collaboration networks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialstar.operators.graph import connected_components


def collaboration_edges(sponsor_links: DataFrame) -> DataFrame:
    """Edges joining each study's lead sponsors with its collaborators.

    Only connectivity matters, so instead of every lead x collaborator pair
    each study contributes a star: its smallest lead to every collaborator,
    and its smallest collaborator to every lead.  That links the same
    sponsors with edges linear in the study's sponsor count.
    """
    roles = sponsor_links.select("study_key", "sponsor_key", "is_lead", "is_collaborator")
    hubs = roles.groupBy("study_key").agg(
        F.min(F.when(F.col("is_lead"), F.col("sponsor_key"))).alias("lead_hub"),
        F.min(F.when(F.col("is_collaborator"), F.col("sponsor_key"))).alias("collab_hub"),
    ).where(F.col("lead_hub").isNotNull() & F.col("collab_hub").isNotNull())
    spokes = roles.join(hubs, "study_key")
    to_collabs = spokes.where(F.col("is_collaborator")).select(
        F.col("lead_hub").alias("src"), F.col("sponsor_key").alias("dst"))
    to_leads = spokes.where(F.col("is_lead")).select(
        F.col("collab_hub").alias("src"), F.col("sponsor_key").alias("dst"))
    return to_collabs.unionByName(to_leads)


def sponsor_components(sponsor_links: DataFrame) -> DataFrame:
    """Per sponsor in the link fact: its collaboration component and the component's size."""
    vertices = sponsor_links.select(F.col("sponsor_key").alias("id"))
    comps = connected_components(vertices, collaboration_edges(sponsor_links))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("sponsor_key"), F.col("component").alias("component_key"),
        "component_size")
