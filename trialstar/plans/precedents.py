"""Completed studies that are most like each active one, by the words of their descriptions."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialstar.functions import is_active
from trialstar.plans.variants import with_plain_name

TEXT_COLUMNS = ["brief_title", "brief_summary", "detailed_description"]
BLOCK_STUDIES = 512
_TERMS_AT_ONCE = 4096


def term_vectors(studies: DataFrame) -> DataFrame:
    """``(study_key, terms, weights)``: weighted terms of each study's text, scaled to length 1.

    A term weighs its occurrences times the logarithm of how rare it is among all ``studies``.
    Terms are kept as 64-bit hashes.  Studies without a term above 0 have no row.
    """
    text = with_plain_name(studies.select("study_key", F.concat_ws(" ", *TEXT_COLUMNS).alias("text")), "text")
    terms = text.select("study_key", F.explode(F.regexp_extract_all("plain_name", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))
                        .alias("term")).groupBy("study_key", "term").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    # Stored, so that a term of nearly every study can be split when the two are joined.
    spread = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_studies")).checkpoint()
    weight = F.col("n") * F.log(F.lit(float(studies.count())) / F.col("n_studies"))
    weighted = terms.join(spread, "term").select(
        "study_key", F.struct(F.xxhash64("term").alias("term"), weight.alias("weight")).alias("w")).where("w.weight > 0")
    length = F.sqrt(F.sum(F.col("w.weight") * F.col("w.weight")))
    return weighted.groupBy("study_key").agg(F.collect_list("w").alias("w"), length.alias("length")).select(
        "study_key", F.col("w.term").alias("terms"),
        F.transform("w.weight", lambda v: v / F.col("length")).alias("weights"))


def _flat(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, term and weight of every entry of a block's vectors."""
    sizes = rows["terms"].map(len).to_numpy()
    if not sizes.sum():
        return np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0)
    return np.repeat(np.arange(len(rows)), sizes), np.concatenate(list(rows["terms"])), np.concatenate(list(rows["weights"]))


def similarities(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Cosines of all vectors of one block with all of another, some thousand shared terms at a time."""
    sides = [_flat(left), _flat(right)]
    shared = np.intersect1d(sides[0][1], sides[1][1])
    out = np.zeros((len(left), len(right)))
    for start in range(0, len(shared), _TERMS_AT_ONCE):
        some = shared[start:start + _TERMS_AT_ONCE]
        dense = []
        for (row, term, weight), n in zip(sides, out.shape):
            at = np.minimum(np.searchsorted(some, term), len(some) - 1)
            held = some[at] == term
            dense.append(np.zeros((n, len(some))))
            dense[-1][row[held], at[held]] = weight[held]
        out += dense[0] @ dense[1].T
    return np.minimum(out, 1.0)


def _closest(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def closest(met: pd.DataFrame) -> pd.DataFrame:
        active, completed = met[met["is_active"]], met[~met["is_active"]]
        if active.empty or completed.empty:
            return pd.DataFrame({"study_key": [], "similar_study_key": [], "similarity": []})
        found = similarities(active, completed)
        best = np.argsort(-found, axis=1, kind="stable")[:, :k]
        return pd.DataFrame({
            "study_key": np.repeat(active["study_key"].to_numpy(), best.shape[1]),
            "similar_study_key": completed["study_key"].to_numpy()[best.ravel()],
            "similarity": np.take_along_axis(found, best, axis=1).ravel()})

    return closest


def comparable_studies(studies: DataFrame, conditions: DataFrame, vectors: DataFrame, k: int = 10,
                       block_studies: int = BLOCK_STUDIES) -> DataFrame:
    """The ``k`` completed studies on a shared condition that are most similar to each active study.

    The studies of a condition are dealt into blocks of about ``block_studies``, and every block of
    active ones meets every block of completed ones in a task of its own, which returns
    ``k`` rows for a study.  So a task's memory is bounded however common the condition is.
    """
    role = studies.select("study_key", is_active("overall_status").alias("is_active"), "overall_status").where(
        "is_active or overall_status = 'COMPLETED'").select("study_key", F.coalesce("is_active", F.lit(False)).alias("is_active"))
    named = conditions.select("study_key", "condition_key").distinct().join(role, "study_key")
    blocks = named.groupBy("condition_key").agg(
        F.ceil(F.count_if("is_active") / block_studies).cast("int").alias("active_blocks"),
        F.ceil(F.count_if(~F.col("is_active")) / block_studies).cast("int").alias("completed_blocks")).where(
        "active_blocks > 0 and completed_blocks > 0")
    none = {"terms": F.coalesce("terms", F.array().cast("array<bigint>")),
            "weights": F.coalesce("weights", F.array().cast("array<double>"))}
    dealt = named.join(blocks, "condition_key").join(vectors, "study_key", "left").withColumns(none)

    own, other = (F.when(F.col("is_active"), a).otherwise(b) for a, b in (
        (F.col("active_blocks"), F.col("completed_blocks")), (F.col("completed_blocks"), F.col("active_blocks"))))
    meeting = dealt.select(
        "condition_key", "study_key", "is_active", "terms", "weights",
        F.pmod(F.xxhash64("study_key"), own).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), other - 1)).alias("other")).withColumns({
            "active_block": F.when(F.col("is_active"), F.col("own")).otherwise(F.col("other")),
            "completed_block": F.when(F.col("is_active"), F.col("other")).otherwise(F.col("own"))}).drop("own", "other")
    found = meeting.groupBy("condition_key", "active_block", "completed_block").applyInPandas(
        _closest(k), "study_key string, similar_study_key string, similarity double")
    # Two studies that share several conditions met in each of them.
    once = found.groupBy("study_key", "similar_study_key").agg(F.max("similarity").alias("similarity"))
    rank = F.row_number().over(Window.partitionBy("study_key").orderBy(F.desc("similarity"), "similar_study_key"))
    return once.select("study_key", rank.alias("rank"), "similar_study_key", "similarity").where(F.col("rank") <= k)
