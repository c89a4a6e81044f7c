"""How blood composition goes with response to treatment, beyond the plain comparison of two arms."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcohort.functions.columns import percentage
from cellcohort.functions.stats import erfc
from cellcohort.operators.cohort import BASELINE_COHORT, RESPONDER_COHORT, cohort_keys
from cellcohort.operators.compare import compare_groups
from cellcohort.operators.composition import SUMMARY_ATTRIBUTES, frequency_summary, with_core_total
from cellcohort.operators.logistic import cross_fitted_chances, logistic_effects
from cellcohort.operators.ranks import pooled_midranks, ranked_histogram, value_histogram
from cellcohort.operators.shift import arm_shift
from cellcohort.operators.subgroups import compare_subgroups
from cellcohort.plans.summary import current_sheet, responder_cohort_rows, summary_rows
from cellcohort.sources.staging import staged
from cellcohort.study import ALLOWED_SEX, CORE_POPULATIONS, DEFAULT_ALPHA, RESPONDER_ARMS

#: Standard errors on either side of an estimate that hold the true value 95 times in 100.
INTERVAL_95 = 1.959964

#: Parts that the subjects are dealt into when response is predicted.
FOLDS = 5


def adjusted_response_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per core population: how the odds of response change with a percentage point at baseline.

    Age and sex are held fixed, with one observation per baseline sample of the cohort.
    The odds ratio, its 95 % interval and its p-value are null where the data allow no
    finite estimate.
    """
    sheet = current_sheet(spark, data_dir, RESPONDER_COHORT.predicate() & (F.col("time_from_treatment_start") == 0))
    rows = frequency_summary(sheet, attributes=(*SUMMARY_ATTRIBUTES, "age"))
    rows = rows.where(F.col("percentage").isNotNull() & F.col("age").isNotNull() & F.col("sex").isin(*ALLOWED_SEX))
    rows = rows.withColumn("male", (F.col("sex") == "M").cast("double"))
    found = logistic_effects(rows, ["population"], F.col("response") == RESPONDER_ARMS[0], ["percentage", "age", "male"])
    effect, error = F.col("effect"), F.col("standard_error")
    return found.select(
        "population",
        F.col("n").alias("n_samples"),
        F.exp(effect).alias("odds_ratio"),
        F.exp(effect - INTERVAL_95 * error).alias("ci_low"),
        F.exp(effect + INTERVAL_95 * error).alias("ci_high"),
        erfc(F.abs(effect) / (error * math.sqrt(2))).alias("p_value"),
    )


def subject_changes(rows: DataFrame) -> DataFrame:
    """Each subject's change of percentage from its own value at time 0, for every other time point.

    Several samples of a subject at one time point count as their mean. A subject that
    shows two responses counts as two.
    """
    subject = ["subject", "response", "population"]
    rows = rows.where(F.col("percentage").isNotNull() & F.col("time_from_treatment_start").isNotNull())
    means = rows.groupBy(*subject, "time_from_treatment_start").agg(F.avg("percentage").alias("value"))
    at_start = F.max(F.when(F.col("time_from_treatment_start") == 0, F.col("value"))).over(Window.partitionBy(*subject))
    changes = means.withColumn("change", F.round(F.col("value") - at_start, 9))
    return changes.where("time_from_treatment_start <> 0 and change is not null").drop("value")


def change_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responders against non-responders by how far each population's share moved since time 0.

    One row per time point and core population, with subjects as the unit of the rank test.
    """
    changes = subject_changes(responder_cohort_rows(spark, data_dir))
    keys = ["time_from_treatment_start", "population"]
    found = compare_groups(changes, keys, "response", "change", RESPONDER_ARMS, places=None)
    return found.select(
        *keys,
        F.col("n1").alias("n_responders"),
        F.col("n2").alias("n_non_responders"),
        F.col("mean1").alias("mean_change_responders"),
        F.col("mean2").alias("mean_change_non_responders"),
        F.col("median1").alias("median_change_responders"),
        F.col("median2").alias("median_change_non_responders"),
        F.col("u").alias("mann_whitney_u"),
        "p_value",
        F.col("significant").alias("significant_p_lt_0_05"),
    )


def clustered_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The responder comparison with a p-value that allows for several samples of one subject.

    The variance of U comes from each subject's sum of centred ranks, so samples that
    move together count for less than as many subjects would. A subject that shows two
    responses counts as two.
    """
    rows = responder_cohort_rows(spark, data_dir).where(F.col("percentage").isNotNull())
    ranked = pooled_midranks(rows, ["population"], "percentage")
    subjects = ranked.groupBy("population", "subject", "response").agg(F.sum("midrank").alias("ranks"), F.count(F.lit(1)).cast("double").alias("n"))
    first = F.col("response") == RESPONDER_ARMS[0]
    sums = subjects.groupBy("population").agg(
        F.count_if(first).alias("k1"),
        F.count_if(~first).alias("k2"),
        F.sum(F.when(first, F.col("n")).otherwise(0.0)).alias("n1"),
        F.sum(F.when(first, 0.0).otherwise(F.col("n"))).alias("n2"),
        F.sum(F.when(first, F.col("ranks"))).alias("ranks"),
        F.sum(F.col("ranks") * F.col("ranks")).alias("rr"),
        F.sum(F.col("ranks") * F.col("n")).alias("rn"),
        F.sum(F.col("n") * F.col("n")).alias("nn"),
    )
    k1, k2, n1, n2 = (F.col(c) for c in ("k1", "k2", "n1", "n2"))
    middle = (n1 + n2 + 1) / 2
    spread = F.greatest(F.col("rr") - 2 * middle * F.col("rn") + middle * middle * F.col("nn"), F.lit(0.0))
    sums = sums.withColumn("u", F.when((k1 > 0) & (k2 > 0), F.col("ranks") - n1 * (n1 + 1) / 2))
    sums = sums.withColumn("sigma", F.when(k1 + k2 > 1, F.sqrt(k1 * k2 / ((k1 + k2) * (k1 + k2 - 1)) * spread)))
    z = (F.abs(F.col("u") - n1 * n2 / 2) - 0.5) / F.when(F.col("sigma") > 0, F.col("sigma"))
    p = F.when(F.col("u").isNotNull(), F.when(z > 0, F.least(erfc(z / math.sqrt(2)), F.lit(1.0))).otherwise(1.0))
    return sums.withColumn("p_value", p).select(
        "population",
        k1.alias("n_responders"),
        k2.alias("n_non_responders"),
        n1.cast("long").alias("n_samples_responders"),
        n2.cast("long").alias("n_samples_non_responders"),
        F.col("u").alias("mann_whitney_u"),
        "p_value",
        F.coalesce(F.col("p_value") < DEFAULT_ALPHA, F.lit(False)).alias("significant_p_lt_0_05"),
    )


def subgroup_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responders against non-responders in every cohort and its sex and time-point subgroups.

    A null ``sex`` or time spans all values. ``q_value`` is the expected share of false
    finds if all rows with this p-value or a smaller one are taken as discoveries.
    """
    known = F.col("response").isin(*RESPONDER_ARMS)
    rows = cohort_keys(summary_rows(spark, data_dir, known)).where(F.col("percentage").isNotNull())
    cohort, parts = ["condition_key", "treatment_key", "sample_type_key", "population"], ["sex", "time_from_treatment_start"]
    keys = [*cohort, *parts]
    found = compare_subgroups(rows, cohort, parts, "response", "percentage")
    found = found.select(*keys, F.col("n1").alias("n_responders"), F.col("n2").alias("n_non_responders"), F.col("u").alias("mann_whitney_u"), "p_value")
    return with_q_values(staged(found), "p_value").withColumn("discovery", F.col("q_value") < DEFAULT_ALPHA)


def with_q_values(tests: DataFrame, p: str, buckets: int = 1024) -> DataFrame:
    """``tests`` with ``q_value``, the step-up false discovery rate of its p-values over all rows.

    A test's value is the smallest ``p' m / r'`` over the p-values ``p'`` from its own on,
    where ``r'`` of ``m`` tests are at or below ``p'``. That running minimum goes over
    buckets of neighbouring ranks first and then within each, so no task orders all tests.
    """
    hist = value_histogram(tests.withColumn("_all", F.lit(1)), ["_all"], p, {"w": F.lit(True)})
    ranked = ranked_histogram(hist, ["_all"], p, ["w"])
    upto = F.col("below_w") + F.col("w")
    rates = ranked.select(
        F.col(p).alias("_p"), (F.col(p) * F.col("total_w") / upto).alias("_rate"), F.floor((upto - 1) * buckets / F.col("total_w")).alias("_bucket")
    )
    rates = staged(rates)
    later = Window.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = rates.groupBy("_bucket").agg(F.min("_rate").alias("_least")).select("_bucket", F.min("_least").over(later).alias("_beyond"))
    within = Window.partitionBy("_bucket").orderBy(F.desc("_p")).rowsBetween(Window.unboundedPreceding, 0)
    found = rates.join(beyond, "_bucket").select("_p", F.least(F.min("_rate").over(within), "_beyond").alias("q_value"))
    return tests.join(found, F.col(p) == F.col("_p"), "left").drop("_p")


def effect_across_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each core population's mean difference between the arms, combined over projects.

    Projects weigh by the precision of their difference and by how far projects disagree
    beyond chance (``tau_squared``, and ``i_squared`` in per cent). A project needs two
    values in each arm that are not all equal.
    """
    rows = responder_cohort_rows(spark, data_dir).where(F.col("percentage").isNotNull())
    arms = rows.groupBy("project", "population").agg(
        *[f(F.when(F.col("response") == arm, F.col("percentage"))).alias(f"{name}{i}") for i, arm in enumerate(RESPONDER_ARMS) for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_samp))]
    )
    arms = arms.where("n0 >= 2 and n1 >= 2").select("population", (F.col("mean0") - F.col("mean1")).alias("d"), (F.col("var0") / F.col("n0") + F.col("var1") / F.col("n1")).alias("v"))
    arms = staged(arms.where("v > 0"))

    w = 1 / F.col("v")
    fixed = arms.groupBy("population").agg(F.count(F.lit(1)).alias("k"), F.sum(w).alias("w"), F.sum(w * w).alias("ww"), (F.sum(w * F.col("d")) / F.sum(w)).alias("m"))
    q = F.sum(w * (F.col("d") - F.col("m")) ** 2)
    spread = arms.join(fixed, "population").groupBy("population", "k", "w", "ww").agg(q.alias("q"))
    excess = F.greatest(F.col("q") - (F.col("k") - 1), F.lit(0.0))
    spread = spread.select(
        "population",
        "k",
        F.when(F.col("k") > 1, excess / (F.col("w") - F.col("ww") / F.col("w"))).otherwise(0.0).alias("tau_squared"),
        F.when((F.col("k") > 1) & (F.col("q") > 0), 100 * excess / F.when(F.col("q") > 0, F.col("q"))).otherwise(0.0).alias("i_squared"),
    )
    u = 1 / (F.col("v") + F.col("tau_squared"))
    out = arms.join(spread, "population").groupBy("population", "k", "tau_squared", "i_squared").agg((F.sum(u * F.col("d")) / F.sum(u)).alias("difference"), (1 / F.sqrt(F.sum(u))).alias("se"))
    return out.select(
        "population",
        F.col("k").alias("n_projects"),
        "difference",
        (F.col("difference") - INTERVAL_95 * F.col("se")).alias("ci_low"),
        (F.col("difference") + INTERVAL_95 * F.col("se")).alias("ci_high"),
        erfc(F.abs("difference") / (F.col("se") * math.sqrt(2))).alias("p_value"),
        "tau_squared",
        "i_squared",
    )


def predict_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each baseline sample's chance that its subject responds, from blood composition, age and sex.

    Subjects with a known response are dealt into five folds and predicted from the
    other four, so that no prediction has seen its own subject's response; the others
    are predicted from all of them. A missing age counts as average and a sex other
    than M or F as halfway. Samples that lack a share have no prediction and teach none.
    """
    rows = with_core_total(current_sheet(spark, data_dir, BASELINE_COHORT.predicate()))
    sex = F.when(F.col("sex") == "M", 1.0).when(F.col("sex") == "F", 0.0).otherwise(0.5)
    shares = [f"share_{p}" for p in CORE_POPULATIONS]
    rows = rows.select("sample", "subject", "response", "age", sex.alias("male"), *[percentage(p, "total_count").alias(s) for p, s in zip(CORE_POPULATIONS, shares)])
    known = F.coalesce(F.col("response").isin(*RESPONDER_ARMS), F.lit(False))
    rows = staged(rows.withColumn("fold", F.when(known, F.pmod(F.xxhash64("subject"), F.lit(FOLDS)) + 1)))

    whole = F.lit(True)
    for share in shares:
        whole = whole & F.col(share).isNotNull()
    # The shares add up to 100, so the last one says nothing new.
    found = cross_fitted_chances(rows.where(whole), "fold", FOLDS, known, F.col("response") == RESPONDER_ARMS[0], [*shares[:-1], "age", "male"])
    found = found.unionByName(rows.where(~whole).withColumn("probability", F.lit(None).cast("double")))
    return found.select("sample", "subject", "response", F.col("fold").cast("long").alias("fold"), "probability")


def response_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many percentage points responders' shares lie above those of non-responders, with a 95 % interval."""
    found = arm_shift(responder_cohort_rows(spark, data_dir), ["population"], "response", "percentage", RESPONDER_ARMS, z=INTERVAL_95)
    return found.select("population", F.col("n1").alias("n_responders"), F.col("n2").alias("n_non_responders"), "shift", "ci_low", "ci_high")
