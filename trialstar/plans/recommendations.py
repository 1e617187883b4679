"""Sites that active studies could add, by their experience with the studies' conditions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of experience and sets of conditions that meet in one task, and the rows that it sums up at a time.
BLOCK_ROWS = 100_000
BLOCK_SETS = 50_000
SUM_ROWS = 2_000_000


def site_experience(sites: DataFrame, site_links: DataFrame, conditions: DataFrame) -> DataFrame:
    """``(condition_key, site_key, experience)``: the studies that link a site of the dimension to a condition."""
    used = site_links.select("study_key", "site_key").distinct().join(sites.select("site_key"), "site_key", "left_semi")
    return used.join(conditions.select("study_key", "condition_key").distinct(), "study_key").groupBy(
        "condition_key", "site_key").agg(F.count(F.lit(1)).alias("experience"))


def _slices(lengths: np.ndarray, most: int) -> Iterator[slice]:
    """Runs of neighbours whose lengths add up to ``most`` at most, or single ones that are longer."""
    ends, start = np.cumsum(lengths), 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield slice(start, end)
        start = end


def _best_here(experience: pa.Table, asked: pa.Table) -> pa.Table:
    """The ``wanted`` best sites of each set of conditions among the sites of one block."""
    experience, asked = experience.combine_chunks(), asked.combine_chunks()
    sites = pc.unique(experience["site_key"]).sort()
    conditions = pc.unique(experience["condition_key"])
    at = pc.index_in(experience["condition_key"], conditions).to_numpy()
    order = np.argsort(at, kind="stable")
    site = pc.index_in(experience["site_key"], sites).to_numpy()[order].astype("i8")
    studies = experience["experience"].to_numpy()[order]
    n_sites = np.append(np.bincount(at, minlength=len(conditions)), 0)
    first = np.cumsum(n_sites) - n_sites

    # A condition without sites here is the last one, of no rows.
    member = pc.fill_null(pc.index_in(pc.list_flatten(asked["conditions"]), conditions), len(conditions)).to_numpy()
    of_set = pc.list_parent_indices(asked["conditions"]).to_numpy()
    wanted = asked["wanted"].to_numpy()
    per_set = np.bincount(of_set, n_sites[member], len(asked)).astype("i8")
    found = []
    for some in _slices(per_set, SUM_ROWS):
        here = slice(*np.searchsorted(of_set, (some.start, some.stop)))
        n, begin = n_sites[member[here]], first[member[here]]
        row = np.arange(n.sum()) + np.repeat(begin - np.cumsum(n) + n, n)
        pair = np.repeat(of_set[here], n) * len(sites) + site[row]
        order = np.argsort(pair, kind="stable")
        pair = pair[order]
        starts = np.flatnonzero(np.diff(pair, prepend=-1))
        total = np.add.reduceat(studies[row[order]], starts) if len(starts) else studies[:0]
        owner, place = np.divmod(pair[starts], max(len(sites), 1))
        best = np.lexsort((place, -total, owner))
        rank = np.arange(len(best)) - np.searchsorted(owner, owner)
        best = best[rank < wanted[owner]]
        found.append((owner[best], place[best], total[best]))
    owner, place, total = (np.concatenate(x) for x in zip(*found, strict=True)) if found else np.zeros((3, 0), "i8")
    return pa.table({"first_study": asked["first_study"].take(pa.array(owner)), "site_key": sites.take(pa.array(place)),
                     "experience": pa.array(total, pa.int64())})


def _best_sites(asked: DataFrame, experience: DataFrame, block_rows: int, block_sets: int) -> DataFrame:
    """Per set of conditions: its ``wanted`` most experienced sites, ranked.

    Sites are dealt into blocks, and so are the sets.  Every block of sites meets every block of
    sets in a task of its own, which sums up the sites of a set in memory and returns
    the ``wanted`` best of them.  So the many sites of common conditions are never written out
    for every set that names them, and a task's memory is bounded.
    """
    site_blocks, set_blocks = (max(1, -(-df.count() // most)) for df, most in (
        (experience, block_rows), (asked, block_sets)))
    dealt = asked.withColumn("set_block", F.pmod(F.xxhash64("first_study"), F.lit(set_blocks)))
    named = dealt.select("set_block", F.explode("conditions").alias("condition_key")).distinct()
    sites = experience.join(named, "condition_key").select(
        F.col("set_block").alias("set_block"), F.pmod(F.xxhash64("site_key"), F.lit(site_blocks)).alias("site_block"),
        "condition_key", "site_key", "experience")
    sets = dealt.withColumn("site_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(site_blocks - 1).cast("long"))))
    # Blocks hold few bytes but much work, so they are not to be merged into fewer tasks.
    blocks, tasks = ("set_block", "site_block"), site_blocks * set_blocks
    here, there = (df.repartition(tasks, *blocks).groupBy(*blocks) for df in (sites, sets))
    found = here.cogroup(there).applyInArrow(
        _best_here, "first_study string, site_key string, experience long")
    best = Window.partitionBy("first_study").orderBy(F.desc("experience"), "site_key")
    return found.withColumn("place", F.row_number().over(best)).join(
        asked, "first_study").where("place <= wanted").select("conditions", "site_key", "experience", "place")


def recommend_sites(active: DataFrame, conditions: DataFrame, site_links: DataFrame, experience: DataFrame,
                    k: int = 10, block_rows: int = BLOCK_ROWS, block_sets: int = BLOCK_SETS) -> DataFrame:
    """The ``k`` most experienced sites that each active study does not use yet.

    Studies of the same conditions share one ranking.  A study finds its sites among the
    first ``k`` places of it and as many more as it uses sites already.
    """
    used = site_links.select("study_key", "site_key").distinct()
    n_used = used.groupBy("study_key").agg(F.count(F.lit(1)).alias("n_used"))
    asking = active.select("study_key").join(conditions, "study_key").groupBy("study_key").agg(
        F.array_sort(F.collect_set("condition_key")).alias("conditions")).join(n_used, "study_key", "left").select(
        "study_key", "conditions", (F.coalesce("n_used", F.lit(0)) + k).alias("wanted"))
    asked = asking.groupBy("conditions").agg(F.max("wanted").alias("wanted"), F.min("study_key").alias("first_study"))
    ranked = _best_sites(asked, experience, block_rows, block_sets)
    free = asking.join(ranked, "conditions").where("place <= wanted").join(used, ["study_key", "site_key"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("study_key").orderBy("place"))
    return free.select("study_key", rank.alias("rank"), "site_key", "experience").where(F.col("rank") <= k)
