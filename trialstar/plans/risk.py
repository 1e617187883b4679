"""Termination risk: which design and sponsor features go with studies stopping early.

Finished studies are the training set: those that ended ``COMPLETED`` are
negatives, those ``TERMINATED`` or ``WITHDRAWN`` positives.  Each study gets
one feature row from the marts (design fields, enrollment, eligibility,
lead-sponsor class, and its sponsor, condition, intervention and site link
counts); a logistic regression is fitted on a deterministic 80% of the
finished studies (by a hash of the study key) and scored on the held-out
20%; active studies are then scored with the fitted model.

All steps are Spark ML stages: indexing and encoding the categories, the
assembly and the fit run on the executors; only the fitted coefficients,
one per feature level, come back to the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialstar.functions import is_active

COMPLETED = ("COMPLETED",)
STOPPED_EARLY = ("TERMINATED", "WITHDRAWN")
CATEGORICAL = ("study_type", "allocation", "intervention_model", "primary_purpose", "masking",
               "sex", "lead_sponsor_class")
FLAGS = ("healthy_volunteers", "has_dmc", "is_fda_regulated_drug", "is_fda_regulated_device",
         "has_expanded_access")
COUNTS = ("num_sponsors", "num_conditions", "num_interventions", "num_sites",
          "num_collaborators")
HOLDOUT_PERCENT = 20
# How many features are named as reasons for a study's risk.
REASONS = 3
# Enrollment is left out: a finished study reports the number it reached, an active one its
# plan, so count and type tell how the study ended.
# Study columns the features read: a narrow pick of the latest committed version.
STUDY_COLUMNS = ("nct_id", "overall_status", *[c for c in CATEGORICAL if c != "lead_sponsor_class"],
                 *FLAGS, "minimum_age_years", "maximum_age_years")


def study_features(studies: DataFrame, facts: dict[str, DataFrame],
                   sponsors: DataFrame) -> DataFrame:
    """One row per study: label-free features from the study dimension and the link facts.

    ``studies`` holds the latest committed row per study (``STUDY_COLUMNS``);
    ``facts`` the four link facts by kind; ``sponsors`` the sponsor dimension.
    Link counts come from one aggregation over the unioned facts; the lead
    sponsor's class from a join of the lead links with the sponsor dimension.
    """
    tagged = None
    for kind, fact in facts.items():
        part = fact.select("study_key", F.lit(kind).alias("_k"),
                           (F.col("is_collaborator") if kind == "sponsor" else F.lit(False))
                           .alias("_collab"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy("study_key").agg(
        F.count_if(F.col("_k") == "sponsor").alias("num_sponsors"),
        F.count_if(F.col("_k") == "condition").alias("num_conditions"),
        F.count_if(F.col("_k") == "intervention").alias("num_interventions"),
        F.count_if(F.col("_k") == "site").alias("num_sites"),
        F.count_if(F.coalesce(F.col("_collab"), F.lit(False))).alias("num_collaborators"),
    )
    lead_class = lead_sponsor_class(facts["sponsor"], sponsors)
    base = studies.select(
        "study_key", "nct_id", "overall_status",
        *[F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c)
          for c in CATEGORICAL if c != "lead_sponsor_class"],
        *[F.coalesce(F.col(c), F.lit(False)).cast("double").alias(c) for c in FLAGS],
        F.coalesce(F.col("minimum_age_years"), F.lit(0)).cast("double").alias("minimum_age"),
        F.coalesce(F.col("maximum_age_years"), F.lit(100)).cast("double").alias("maximum_age"),
    )
    out = base.join(counts, "study_key", "left").join(lead_class, "study_key", "left")
    return out.select(
        *base.columns,
        F.coalesce(F.col("lead_sponsor_class"), F.lit("(none)")).alias("lead_sponsor_class"),
        *[F.log1p(F.coalesce(F.col(c), F.lit(0))).cast("double").alias(c) for c in COUNTS],
    )


def labelled(features: DataFrame) -> DataFrame:
    """Finished studies with ``label`` 1 for stopped early, 0 for completed."""
    status = F.upper(F.col("overall_status"))
    return features.where(status.isin(*COMPLETED, *STOPPED_EARLY)).withColumn(
        "label", status.isin(*STOPPED_EARLY).cast("double"))


def held_out(percent: int = HOLDOUT_PERCENT) -> F.Column:
    """A fixed split by study key: the same study is always on the same side."""
    return F.pmod(F.xxhash64("study_key"), F.lit(100)) < F.lit(percent)


def _pipeline(reg_param: float) -> Pipeline:
    cats = list(CATEGORICAL)
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in cats],
                            outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep")
    numeric = [*FLAGS, "minimum_age", "maximum_age", *COUNTS]
    assembler = VectorAssembler(inputCols=[*numeric, *[f"{c}_vec" for c in cats]],
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            elasticNetParam=0.0, standardization=True, maxIter=100)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


@dataclass
class RiskModel:
    model: PipelineModel
    holdout_auc: float | None
    n_train: int
    n_holdout: int

    def weights(self, scored: DataFrame) -> dict[str, float]:
        """Each feature's weight by name, in vector order; positive ones predict an early stop."""
        groups = scored.schema["features"].metadata["ml_attr"]["attrs"].values()
        names = [a["name"] for a in sorted((a for g in groups for a in g), key=lambda a: a["idx"])]
        return dict(zip(names, self.model.stages[-1].coefficients.toArray().tolist(), strict=True))

    def score(self, features: DataFrame) -> DataFrame:
        """Features plus ``termination_risk``, the fitted probability of stopping early."""
        scored = self.model.transform(features)
        return scored.withColumn("termination_risk",
                                 vector_to_array("probability")[1].cast("double"))


def fit(features: DataFrame, reg_param: float = 0.01) -> RiskModel | None:
    """Fit on the training side of the finished studies and measure AUC on the held-out side.

    None when there is no finished study to learn from.
    """
    data = labelled(features)
    train = data.where(~held_out())
    test = data.where(held_out())
    if train.isEmpty():
        return None
    model = _pipeline(reg_param).fit(train)
    n_train, n_test = train.count(), test.count()
    auc = None
    if n_test:
        labels = test.agg(F.countDistinct("label")).first()[0]
        if labels == 2:
            auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC") \
                .evaluate(model.transform(test))
    return RiskModel(model, auc, n_train, n_test)


def _reasons(scored: DataFrame, weights: dict[str, float]) -> F.Column:
    """The features that raise a study's risk most, each with what it adds to the log-odds."""
    named = F.array(*[F.struct(F.lit(n).alias("feature"), F.lit(w).alias("weight"))
                      for n, w in weights.items()])
    effects = F.zip_with(vector_to_array("features"), named, lambda x, w: F.struct(
        (x * w["weight"]).alias("effect"), w["feature"].alias("feature")))
    raising = F.filter(effects, lambda e: e["effect"] > 0)
    return F.slice(F.sort_array(raising, asc=False), 1, REASONS)


def score_active(risk: RiskModel | None, features: DataFrame) -> DataFrame:
    """Active studies with their termination risk, its main reasons and the held-out AUC.

    Without a model, risk, reasons and AUC are NULL.
    """
    active = features.where(is_active("overall_status"))
    if risk is None:
        return active.select(
            "study_key", "nct_id", "overall_status", "lead_sponsor_class", "study_type",
            F.lit(None).cast("double").alias("termination_risk"),
            F.lit(None).cast("array<struct<effect:double,feature:string>>").alias("reasons"),
            F.lit(None).cast("double").alias("model_holdout_auc"))
    scored = risk.score(active)
    return scored.select(
        "study_key", "nct_id", "overall_status", "lead_sponsor_class", "study_type",
        "termination_risk", _reasons(scored, risk.weights(scored)).alias("reasons"),
        F.lit(risk.holdout_auc).cast("double").alias("model_holdout_auc"),
    )


def lead_sponsor_class(sponsor_links: DataFrame, sponsors: DataFrame) -> DataFrame:
    """``(study_key, lead_sponsor_class)``: the class of the study's lead (the greatest if several)."""
    return (sponsor_links.where(F.col("is_lead")).select("study_key", "sponsor_key")
            .join(sponsors.select("sponsor_key", "sponsor_class"), "sponsor_key", "left")
            .groupBy("study_key").agg(F.max("sponsor_class").alias("lead_sponsor_class")))


def termination_rates(studies: DataFrame, sponsor_links: DataFrame,
                      sponsors: DataFrame) -> DataFrame:
    """Per lead-sponsor class and study type: finished studies and the share stopped early.

    The descriptive side of the risk model, over the same labels: finished
    means completed, terminated or withdrawn; NULL class or type is a group
    of its own.
    """
    finished = labelled(studies.select("study_key", "overall_status", "study_type"))
    with_class = finished.join(lead_sponsor_class(sponsor_links, sponsors), "study_key", "left")
    return with_class.groupBy("lead_sponsor_class", "study_type").agg(
        F.count(F.lit(1)).alias("n_finished"),
        F.sum("label").cast("bigint").alias("n_stopped_early"),
    ).withColumn("stopped_early_rate",
                 (F.col("n_stopped_early") / F.col("n_finished")).cast("double"))
