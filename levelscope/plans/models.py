"""Models fitted on the rounds: level difficulty and churn propensity.

Level difficulty
    Each account has a skill ``s`` and each level a difficulty ``b``; a
    round is won with probability ``sigmoid(s - b)``. Both are fitted jointly
    by minimising the rounds' log-loss plus ``0.5 * (sum s^2 + sum b^2)``,
    so hard levels stand out whoever plays them. Rounds are first reduced to
    one row per (account, level) with round and win counts, so every pass
    reads pairs, not rounds. The fit alternates Newton steps over all skills
    and over all difficulties as distributed aggregates; no vector with one
    entry per account is ever held by the driver.

Churn propensity
    Player-days of the churn families are described by their day's rounds
    (counts, outcomes, effort, progression, payer) and labelled with the
    day-7 churn flag where it is known (days at least eight days before the
    newest date). A scaled logistic regression is trained on the older part
    of the labelled days, evaluated on the newer part (area under ROC), and
    scores the player-days of the processing date.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope import config
from levelscope.functions.columns import family_key
from levelscope.operators.relational import dedupe
from levelscope.session import work_path
from levelscope.sources.sinks import materialize

LEVEL_KEY = ["application_cd", "level_name", "level_location"]

#: Target size of one account bucket of the difficulty fit, in (account, level) pairs.
PAIRS_PER_BUCKET = 4_000_000


def difficulty_pairs(rounds: DataFrame) -> DataFrame:
    """Won and lost rounds reduced to (account, level) pairs with round and win counts."""
    result = F.upper("round_result_cd")
    rows = dedupe(
        rounds.where(result.isin("WIN", "LOSE") & F.col("room_stc.name").isNotNull()).select(
            "round_uuid", "account_id", "application_cd", "room_stc", "round_result_cd"
        ),
        "round_uuid",
    )
    return rows.groupBy(
        "account_id", "application_cd",
        F.upper("room_stc.name").alias("level_name"),
        F.coalesce(F.upper("room_stc.location"), F.lit("")).alias("level_location"),
    ).agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count_if(F.upper("round_result_cd") == "WIN").alias("wins"),
    )


def _newton_step(value: str, grad: Column, hess: Column, relax: float) -> Column:
    """Over-relaxed Newton step of one coordinate, with the unit L2 penalty added."""
    return relax * (grad + F.col(value)) / (hess + F.lit(1.0))


def expected_wins(pairs: DataFrame, skills: DataFrame, difficulty: DataFrame) -> DataFrame:
    """The pairs with their players' skill, their levels' difficulty, the wins to expect and how sharply those change.

    The skills are always joined bucket by bucket: a broadcast would send one
    value per account through the driver.
    """
    rows = pairs.join(skills.hint("merge"), "account_id").join(difficulty, LEVEL_KEY)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("difficulty") - F.col("skill")))
    return rows.withColumns({"_np": F.col("n") * p, "_h": F.col("n") * p * (F.lit(1.0) - p)})


def level_difficulty_estimates(spark: SparkSession, rounds: DataFrame, max_iter: int = 1000,
                               tol: float = 1e-6, relax: float = 1.6) -> DataFrame:
    """Difficulty, rounds and wins per level from the jointly fitted skill-difficulty model.

    Block coordinate descent: all skills given the difficulties, then all
    difficulties given the skills, each coordinate by one Newton step
    (over-relaxed by ``relax``; a growing step falls back to plain Newton),
    until no value moves by more than ``tol``. The objective is strictly
    convex, so the fixed point is the unique minimiser.

    Layout: the (account, level) pairs and each iteration's skills are stored
    as tables bucketed by account with the same bucket count (about
    ``PAIRS_PER_BUCKET`` pairs per bucket, counted while the pairs are
    staged, so small fits do not write thousands of tiny files), so the skill
    join and the per-account sums need no shuffle at all; the pairs never
    move after they are stored. Difficulties have one row per level (bounded
    by the game's level set, not by the data) and are broadcast after a size
    check; the difficulty step shuffles only partial per-level sums. Each
    iteration's values are stored in the shared folder (alternating between
    two copies), so lineage and plan size estimates stay one iteration long
    and a lost executor recomputes one step at most. Only the largest step
    reaches the driver, observed while the values are written.
    """
    from pyspark.sql import Observation

    from levelscope.operators.relational import fits_broadcast

    folder = work_path(spark, "difficulty_fit")
    prefix = f"difficulty_{uuid.uuid4().hex[:10]}"
    buckets = 1

    def store(df: DataFrame, name: str, by_account: bool = False) -> tuple[DataFrame, float, int]:
        """Writes ``df`` and returns it read back, with its largest ``_step`` and row count seen in the write."""
        seen = Observation(f"{prefix}_{name}")
        observed = df.observe(seen, F.max("_step").alias("step"), F.count(F.lit(1)).alias("rows"))
        writer = observed.drop("_step").write.mode("overwrite")
        if by_account:
            table = f"{prefix}_{name}"
            writer.bucketBy(buckets, "account_id").sortBy("account_id").option(
                "path", f"{folder}/{name}").saveAsTable(table)
            stored = spark.table(table)
        else:
            writer.parquet(f"{folder}/{name}")
            stored = spark.read.parquet(f"{folder}/{name}")
        metrics = seen.get
        return stored, metrics.get("step") or 0.0, metrics.get("rows") or 0

    pairs = difficulty_pairs(rounds)
    zero = F.lit(0.0).alias("_step")
    staged, _, n_pairs = store(pairs.select(
        "account_id", *LEVEL_KEY, F.col("rounds").cast("double").alias("n"),
        F.col("wins").cast("double").alias("w"), zero,
    ), "pairs_staged")
    # Buckets of about PAIRS_PER_BUCKET pairs, at most one per shuffle partition.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(1, min(parts, -(-n_pairs // PAIRS_PER_BUCKET)))
    by_account, _, _ = store(staged.withColumn("_step", zero), "pairs", by_account=True)
    level_stats = by_account.groupBy(*LEVEL_KEY).agg(
        F.sum("n").cast("bigint").alias("rounds"), F.sum("w").cast("bigint").alias("wins")
    )
    skills, _, _ = store(by_account.groupBy("account_id").agg(F.max(F.lit(0.0)).alias("skill"),
                                                           F.max(F.lit(0.0)).alias("_step")),
                      "skills_1", by_account=True)
    difficulty, _, _ = store(level_stats.select(*LEVEL_KEY, F.lit(0.0).alias("difficulty"), zero), "difficulty_1")
    small = fits_broadcast(difficulty)

    def joined(s: DataFrame, b: DataFrame) -> DataFrame:
        return expected_wins(by_account, s, F.broadcast(b) if small else b)

    last_step = float("inf")
    for k in range(max_iter):
        skill_sums = joined(skills, difficulty).groupBy("account_id").agg(
            F.max("skill").alias("skill"), F.sum(F.col("_np") - F.col("w")).alias("_g"), F.sum("_h").alias("_hs")
        )
        skill_move = _newton_step("skill", F.col("_g"), F.col("_hs"), relax)
        skills, skill_step, _ = store(skill_sums.select("account_id", (F.col("skill") - skill_move).alias("skill"),
                                                     F.abs(skill_move).alias("_step")),
                                    f"skills_{k % 2}", by_account=True)
        level_sums = joined(skills, difficulty).groupBy(*LEVEL_KEY).agg(
            F.max("difficulty").alias("difficulty"), F.sum(F.col("w") - F.col("_np")).alias("_g"),
            F.sum("_h").alias("_hs"),
        )
        level_move = _newton_step("difficulty", F.col("_g"), F.col("_hs"), relax)
        difficulty, level_step, _ = store(
            level_sums.select(*LEVEL_KEY, (F.col("difficulty") - level_move).alias("difficulty"),
                              F.abs(level_move).alias("_step")), f"difficulty_{k % 2}",
        )
        step = max(skill_step, level_step)
        if step <= tol:
            break
        if step > 2 * last_step:
            relax = 1.0
        last_step = step
    else:
        raise RuntimeError(f"the difficulty fit still moves by {last_step:g} after {max_iter} iterations")
    return difficulty.join(level_stats, LEVEL_KEY).select(*LEVEL_KEY, "difficulty", "rounds", "wins")


#: A fit that needs more steps than this fails instead of returning unfinished weights.
MAX_STEPS = 1000

FEATURES = ["rounds", "wins", "losses", "quits", "levels", "max_order", "mean_minutes", "mean_moves_left",
            "payer", "attempts"]


def player_day_features(rounds: DataFrame, families=config.CHURN_FAMILIES) -> DataFrame:
    """One row per (app, account, date) of the churn families with activity features."""
    r = dedupe(rounds.where(family_key("application_family_name").isin(list(families))), "round_uuid")
    result = F.upper("round_result_cd")
    return r.groupBy("application_cd", "account_id", "round_start_dt").agg(
        F.count(F.lit(1)).cast("double").alias("rounds"),
        F.count_if(result == "WIN").cast("double").alias("wins"),
        F.count_if(result == "LOSE").cast("double").alias("losses"),
        F.count_if(result == "QUIT").cast("double").alias("quits"),
        F.count_distinct(F.upper("room_stc.name")).cast("double").alias("levels"),
        F.coalesce(F.max("room_stc.order"), F.lit(0)).cast("double").alias("max_order"),
        F.coalesce(F.avg(F.col("round_seconds_qty") / 60000.0), F.lit(0.0)).alias("mean_minutes"),
        F.coalesce(F.avg("round_moves_stc.remaining"), F.lit(0.0)).alias("mean_moves_left"),
        F.max(F.when(F.col("payer_ind") == 1, 1.0).otherwise(0.0)).alias("payer"),
        F.coalesce(F.avg("attempt_num"), F.lit(0.0)).alias("attempts"),
    )


def churn_labels(features: DataFrame, newest: dt.date, threshold: int = config.CHURN_THRESHOLD_DAYS) -> DataFrame:
    """Adds ``churned`` (1.0/0.0) to player-days whose next active date is known to be more than
    ``threshold`` days away or not; days whose label is not yet known are dropped."""
    from pyspark.sql import Window

    nxt = F.lead("round_start_dt").over(Window.partitionBy("application_cd", "account_id").orderBy("round_start_dt"))
    labelled = features.withColumn("_next", nxt)
    known = labelled.where(F.col("round_start_dt") <= F.lit(newest - dt.timedelta(days=threshold + 1)))
    gap = F.datediff(F.coalesce(F.col("_next"), F.lit(newest + dt.timedelta(days=1))), F.col("round_start_dt"))
    return known.withColumn("churned", F.when(gap > threshold, 1.0).otherwise(0.0)).drop("_next")


def binned_auc(scored: DataFrame, label: str, bins: int = 100_000) -> float | None:
    """Area under the ROC curve from a histogram of positive and negative scores.

    Scores are counted per probability bin in one aggregation (at most
    ``bins`` rows reach the driver); pairs within a bin count as ties. With
    100,000 bins the result differs from the exact value only for scores
    closer than 1e-5.
    """
    p = F.col("_p")
    hist = (
        scored.select(F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int").alias("bin"), F.col(label))
        .groupBy("bin")
        .agg(F.sum(F.col(label)).alias("pos"), F.sum(1.0 - F.col(label)).alias("neg"))
        .orderBy("bin")
        .collect()
    )
    total_pos = sum(r.pos for r in hist)
    total_neg = sum(r.neg for r in hist)
    if total_pos == 0 or total_neg == 0:
        return None
    below = 0.0
    area = 0.0
    for r in hist:
        area += r.pos * (below + 0.5 * r.neg)
        below += r.neg
    return area / (total_pos * total_neg)


def churn_propensity(rounds: DataFrame, day: dt.date, newest: dt.date, holdout_days: int = 14,
                     threshold: int = config.CHURN_THRESHOLD_DAYS) -> DataFrame:
    """Trains on older labelled player-days, evaluates on the newest labelled ones, scores ``day``.

    Scoring applies the fitted coefficients with built-in column expressions
    (a dot product over the scaled feature array), so no model object is
    shipped to the executors.

    Returns one row per player-day of ``day`` with ``churn_probability`` and
    the model's held-out area under the ROC curve (``holdout_auc``).
    """
    # Scaling, fitting, testing and scoring all read the features, so they are stored once.
    features = materialize(
        rounds.sparkSession, player_day_features(rounds), work_path(rounds.sparkSession, "churn_features"))
    labelled = churn_labels(features, newest, threshold)
    split = newest - dt.timedelta(days=threshold + 1 + holdout_days)
    train = labelled.where(F.col("round_start_dt") <= F.lit(split))
    test = labelled.where(F.col("round_start_dt") > F.lit(split))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="churned", regParam=0.01, maxIter=MAX_STEPS),
    ])
    model = pipeline.fit(train)
    prepare = PipelineModel(stages=model.stages[:-1])
    fitted = model.stages[-1]
    if fitted.summary.totalIterations >= MAX_STEPS:
        raise RuntimeError(f"the churn model has not converged after {MAX_STEPS} iterations")
    weights = F.array(*[F.lit(float(c)) for c in fitted.coefficients.toArray()])

    def score(df: DataFrame) -> DataFrame:
        x = vector_to_array(F.col("features"))
        margin = F.aggregate(F.zip_with(x, weights, lambda a, c: a * c), F.lit(float(fitted.intercept)),
                             lambda acc, v: acc + v)
        return prepare.transform(df).withColumn("_p", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))

    auc = binned_auc(score(test), "churned")
    scored = score(features.where(F.col("round_start_dt") == F.lit(day)))
    return scored.select(
        "application_cd", "account_id", "round_start_dt",
        F.col("_p").alias("churn_probability"),
        F.when(F.col("_p") > 0.5, 1).otherwise(0).alias("predicted_churn"),
        F.lit(auc).cast("double").alias("holdout_auc"),
    )
