"""Survey studies: 14 diagnosis targets, three keyed splits, several models.

Each (target, seed) pair is one experiment cell. Rather than looping over the
cells, the plans fit them together:

* naive Bayes: the sums of every model come from one cross-product matrix for
  each seed (see :mod:`wideml.plans.comparison`);
* logistic regression (plain, ridge, lasso, on principal components, inside
  cross-validation): one batched Newton fit for all cells
  (:mod:`wideml.operators.batched_logistic`);
* random forests: Spark ML, one fit per cell, several cells at a time from
  driver threads over one persisted, assembled table.

Rows train when ``md5('<seed>:<respondent_id>')`` falls in the first 70% of
buckets; folds use ``md5('fold:<seed>:<respondent_id>')`` modulo 5.
"""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideml.functions.split import fold_of, is_train
from wideml.operators import metrics
from wideml.operators.batched_logistic import LogitFit, LogitSpec, fit_logistic_batch, score_logistic_batch
from wideml.operators.moments import moments_by_group, principal_components
from wideml.operators.ranking import gains
from wideml.operators.scaler import scale_factors
from wideml.plans.comparison import (
    CELL_SCHEMA,
    FITS,
    MODELS,
    Study,
    compare_classifiers,
    forest_cells,
    mean_over_seeds,
    naive_bayes_fits,
    scored_cells,
    training_moments,
)
from wideml.plans.tables import STUDY_SEEDS, SURVEY_ITEMS, SURVEY_RESPONSES, table_path
from wideml.session import checkpoint_dir, fingerprint, persisted, state_path
from wideml.sources import survey as sv
from wideml.sources.seeds import sweep_seeds

KEY = sv.KEY
PENALTY_GRID = (0.001, 0.01, 0.1, 1.0)
FOLDS = 5
# Part of the name of saved progress: raise it when a change of the code changes the results.
RESULTS_VERSION = 2


# --------------------------------------------------------------------------
# Inputs


def typed_rows(spark: SparkSession, tables: str, materialize: bool = False) -> DataFrame:
    """Valid survey rows; ``materialize`` writes them once to the checkpoint
    folder (cutting lineage) for plans that read them repeatedly."""
    codebook = sv.read_codebook(spark, table_path(tables, SURVEY_ITEMS))
    raw = sv.read_survey_responses(spark, table_path(tables, SURVEY_RESPONSES))
    typed = sv.typed_survey(raw, codebook)
    if materialize:
        checkpoint_dir(spark)
        typed = typed.checkpoint(eager=True)
    return typed


def quarantine_rows(spark: SparkSession, tables: str) -> DataFrame:
    codebook = sv.read_codebook(spark, table_path(tables, SURVEY_ITEMS))
    raw = sv.read_survey_responses(spark, table_path(tables, SURVEY_RESPONSES))
    return sv.quarantined_survey(raw, codebook)


def seeds_of(spark: SparkSession, tables: str) -> list[int]:
    return sweep_seeds(spark, table_path(tables, STUDY_SEEDS))


def split_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """``seed, respondent_id, part`` for every sweep seed and valid respondent."""
    seeds = seeds_of(spark, tables)
    rows = typed_rows(spark, tables).select(
        KEY, F.explode(F.array(*[F.lit(s).cast("bigint") for s in seeds])).alias("seed"))
    return rows.select(
        "seed", KEY,
        F.when(is_train(F.col("seed"), F.col(KEY)), "train").otherwise("test").alias("part"))


def fold_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """``seed, respondent_id, fold`` for the training respondents of each seed."""
    parts = split_assignment(spark, tables).filter(F.col("part") == "train")
    return parts.select("seed", KEY, fold_of(F.col("seed"), F.col(KEY)).alias("fold"))


def target_prevalence(spark: SparkSession, tables: str) -> DataFrame:
    """Positives, positive rate and majority-class rate per target."""
    typed = typed_rows(spark, tables)
    sums = typed.agg(F.count(F.lit(1)).alias("n"), *[F.sum(t).alias(t) for t in sv.TARGETS])
    long = sums.select(
        "n",
        F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.lit(i).alias("pos"),
                                     F.col(t).alias("positives"))
                            for i, t in enumerate(sv.TARGETS)])).alias("x"),
    ).select("n", "x.*")
    rate = F.col("positives") / F.col("n")
    return long.orderBy("pos").select(
        "target",
        F.col("n").cast("bigint").alias("respondents"),
        F.col("positives").cast("bigint").alias("positives"),
        rate.alias("positive_rate"),
        F.greatest(rate, 1 - rate).alias("majority_rate"),
        F.when(F.col("positives") * 2 > F.col("n"), 1).otherwise(0).alias("majority_value"),
    )


# --------------------------------------------------------------------------
# Naive Bayes over all (target, seed) cells at once


def _nb_scored(typed: DataFrame, seeds) -> DataFrame:
    """Every row scored by every cell's model; ``target, seed, key, y, is_train, score, prediction``."""
    study = Study(KEY, tuple(sv.TARGETS), sv.reduced_features)
    cells = study.cells(seeds)
    names = F.array(*(F.struct(F.lit(t).alias("target"), F.lit(s).cast("bigint").alias("seed")) for t, s in cells))
    scored = scored_cells(typed, naive_bayes_fits(typed, study, cells), KEY)
    return scored.withColumn("cell", names[F.col("cell")]).select("cell.*", "key", "y", "is_train", "score", "prediction")


def naive_bayes_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Test rows of every (target, seed) cell with the prediction and log-odds score."""
    typed = typed_rows(spark, tables, materialize=True)
    scored = _nb_scored(typed, seeds_of(spark, tables))
    return scored.filter(~F.col("is_train")).select(
        "target", "seed", F.col("key").alias(KEY), F.col("y").alias("actual"), "prediction", "score")


def naive_bayes_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Train and test ROC AUC of the naive Bayes score per target and seed."""
    typed = typed_rows(spark, tables)
    with persisted(typed):
        scored = _nb_scored(typed, seeds_of(spark, tables))
        auc = metrics.auc_by(scored, ["target", "seed", "is_train"], "score", "y").collect()
    return _two_part_table(spark, auc, "auc", "train_auc", "test_auc", seeds_of(spark, tables))


def binned_auc(spark: SparkSession, tables: str, bins: int = 1000) -> DataFrame:
    """Test AUC of the naive Bayes score from at most ``bins`` score bins."""
    typed = typed_rows(spark, tables)
    with persisted(typed):
        scored = _nb_scored(typed, seeds_of(spark, tables))
        test = scored.filter(~F.col("is_train"))
        rows = metrics.auc_by(test, ["target", "seed"], "score", "y", bins=bins).collect()
    order = {t: i for i, t in enumerate(sv.TARGETS)}
    data = sorted(((r["target"], r["seed"], r["auc"]) for r in rows),
                  key=lambda x: (order[x[0]], x[1]))
    return spark.createDataFrame(data, "target string, seed bigint, auc double")


def _two_part_table(spark, rows, value, train_name, test_name, seeds):
    got = {(r["target"], r["seed"], bool(r["is_train"])): r[value] for r in rows}
    data = [(t, s, got.get((t, s, True)), got.get((t, s, False)))
            for t in sv.TARGETS for s in seeds]
    return spark.createDataFrame(
        data, f"target string, seed bigint, {train_name} double, {test_name} double")


# --------------------------------------------------------------------------
# Comparison of the three models


def _scaled_copy(typed: DataFrame) -> DataFrame:
    """Features divided by their deviation over all rows; targets kept as labels."""
    factors = scale_factors(typed, sv.COLUMNS)
    return typed.withColumns(
        {f"s_{c}": F.col(c) * F.lit(k) for c, k in zip(sv.COLUMNS, factors)})


def comparison_cells(spark: SparkSession, tables: str, scale: bool = False,
                     models=MODELS) -> DataFrame:
    """One row per (model, target, seed): train and test accuracy and fit seconds."""
    typed = typed_rows(spark, tables)

    def features(target: str) -> list[str]:
        return [f"s_{c}" if scale else c for c in sv.reduced_features(target)]

    typed = _scaled_copy(typed) if scale else typed
    return compare_classifiers(typed, KEY, sv.TARGETS, features, seeds_of(spark, tables), models, with_auc=False)


def average_cells(cells: DataFrame) -> DataFrame:
    return mean_over_seeds(cells, sv.TARGETS).drop("test_auc")


def model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    return average_cells(comparison_cells(spark, tables))


def scaled_model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    return average_cells(comparison_cells(spark, tables, scale=True))


def naive_bayes_comparison(spark: SparkSession, tables: str) -> DataFrame:
    return average_cells(comparison_cells(spark, tables, models=("NaiveBayes",)))


def seed_stability(spark: SparkSession, tables: str) -> DataFrame:
    """Spread of test accuracy over the sweep seeds per model and target."""
    cells = comparison_cells(spark, tables)
    return cells.groupBy("model", "target").agg(
        F.min("test_accuracy").alias("min_test_accuracy"),
        F.max("test_accuracy").alias("max_test_accuracy"),
        F.avg("test_accuracy").alias("mean_test_accuracy"),
        F.stddev_pop("test_accuracy").alias("stddev_test_accuracy"),
    )


def sweep_resume(spark: SparkSession, tables: str, state_dir: str | None = None) -> DataFrame:
    """The three-model comparison as a restartable job.

    Each finished (model, target, seed) cell is written to its own folder
    under ``state_dir`` (default: a folder in ``spark.checkpoint.dir``
    named after the inputs, which later sessions find). A rerun reads the recorded cells,
    fits only the missing ones and averages all 126. Writing a cell
    overwrites its own folder, so a cell is never recorded twice.
    """
    if state_dir is None:
        inputs = [table_path(tables, name) for name in (SURVEY_RESPONSES, SURVEY_ITEMS, STUDY_SEEDS)]
        state_dir = state_path(spark, f"survey-sweep-{RESULTS_VERSION}-{fingerprint(spark, inputs)}")
    typed = typed_rows(spark, tables)
    seeds = seeds_of(spark, tables)
    all_cells = [(m, t, s) for m in MODELS for t in sv.TARGETS for s in seeds]
    done = _recorded_cells(spark, state_dir)
    missing = [c for c in all_cells if c not in done]

    def record(rows):
        for row in rows:
            model, target, seed = row[0], row[1], row[2]
            folder = f"{state_dir}/cells/{model}-{target}-{seed}"
            spark.createDataFrame([row], CELL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)

    study = Study(KEY, tuple(sv.TARGETS), sv.reduced_features)
    with persisted(typed):
        typed.count()
        for model in MODELS:
            todo = [(t, s) for m, t, s in missing if m == model]
            if todo and model == "RandomForestClassifier":
                # Forests are slow: record each one as soon as it finishes.
                forest_cells(typed, study, todo, on_cell=lambda row: record([row]))
            elif todo:
                record(FITS[model](typed, study, todo))
    cells = spark.read.schema(CELL_SCHEMA).parquet(f"{state_dir}/cells/*")
    return average_cells(cells)


def _recorded_cells(spark: SparkSession, state_dir: str) -> set[tuple]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{state_dir}/cells")
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return set()
    done = set()
    for status in fs.listStatus(path):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            model, target, seed = status.getPath().getName().rsplit("-", 2)
            done.add((model, target, int(seed)))
    return done


# --------------------------------------------------------------------------
# Logistic regression weights on all rows


def _coefficient_rows(fits, with_selected=False, null_separable=False):
    rows = []
    for fit in fits:
        target = fit.spec.target
        ok = not fit.separable or not null_separable
        terms = [("intercept", fit.intercept)] + list(zip(fit.spec.features, fit.coefficients))
        for term, value in terms:
            v = float(value) if ok else None
            if with_selected:
                rows.append((target, term, v, term == "intercept" or (v is not None and v != 0.0)))
            else:
                rows.append((target, term, v))
    return rows


def logistic_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Unpenalised weights per target on all rows; null where no finite optimum exists."""
    typed = typed_rows(spark, tables)
    specs = [LogitSpec(key=(t,), target=t, features=tuple(sv.reduced_features(t)))
             for t in sv.TARGETS]
    fits = fit_logistic_batch(typed, specs, KEY)
    return spark.createDataFrame(_coefficient_rows(fits, null_separable=True),
                                 "target string, term string, coefficient double")


def ridge_coefficients(spark: SparkSession, tables: str, reg: float = 0.01) -> DataFrame:
    typed = typed_rows(spark, tables)
    specs = [LogitSpec(key=(t,), target=t, features=tuple(sv.reduced_features(t)),
                       penalty="l2", reg=reg) for t in sv.TARGETS]
    fits = fit_logistic_batch(typed, specs, KEY)
    return spark.createDataFrame(_coefficient_rows(fits),
                                 "target string, term string, coefficient double")


def lasso_features(spark: SparkSession, tables: str, reg: float = 0.01) -> DataFrame:
    typed = typed_rows(spark, tables)
    specs = [LogitSpec(key=(t,), target=t, features=tuple(sv.reduced_features(t)),
                       penalty="l1", reg=reg) for t in sv.TARGETS]
    fits = fit_logistic_batch(typed, specs, KEY)
    return spark.createDataFrame(_coefficient_rows(fits, with_selected=True),
                                 "target string, term string, coefficient double, selected boolean")


# --------------------------------------------------------------------------
# AUC of batched logistic fits


def _auc_of(fits, typed, parts) -> dict[tuple, float]:
    scores = score_logistic_batch(typed, fits, KEY, parts=parts)
    rows = metrics.auc_by(scores, ["model", "part"], "margin", "label").collect()
    return {(r["model"], r["part"]): r["auc"] for r in rows}


def covariate_ablation(spark: SparkSession, tables: str) -> DataFrame:
    """Test AUC with and without the distress score per target and seed."""
    typed = typed_rows(spark, tables)
    seeds = seeds_of(spark, tables)
    specs = []
    for t in sv.TARGETS:
        for s in seeds:
            specs.append(LogitSpec(key=(t, s, "full"), target=t,
                                   features=tuple(sv.full_features(t)), seed=s))
            specs.append(LogitSpec(key=(t, s, "reduced"), target=t,
                                   features=tuple(sv.reduced_features(t)), seed=s))
    with persisted(typed):
        fits = fit_logistic_batch(typed, specs, KEY)
        auc = _auc_of(fits, typed, ("test",))
    got = {spec.key: auc.get((m, "test")) for m, spec in enumerate(specs)}
    rows = []
    for t in sv.TARGETS:
        for s in seeds:
            full, reduced = got[(t, s, "full")], got[(t, s, "reduced")]
            gain = None if full is None or reduced is None else full - reduced
            rows.append((t, s, full, reduced, gain))
    return spark.createDataFrame(
        rows, "target string, seed bigint, auc_full double, auc_reduced double, auc_gain double")


def _cv_grid(typed, seeds, penalty) -> dict[tuple, list]:
    """Fold AUCs by target, seed and penalty strength.

    The strengths are fitted from the strongest on, each from the weights of
    the one before.
    """
    fits: list[LogitFit] = []
    last = None
    for lam in sorted(PENALTY_GRID, reverse=True):
        specs = [LogitSpec(key=(t, s, lam), target=t, features=tuple(sv.reduced_features(t)),
                           seed=s, exclude_fold=f, penalty=penalty, reg=lam)
                 for t in sv.TARGETS for s in seeds for f in range(FOLDS)]
        last = fit_logistic_batch(typed, specs, KEY, start=last)
        fits += last
    auc = _auc_of(fits, typed, ("fold",))
    grid: dict[tuple, list] = {}
    for m, fit in enumerate(fits):
        grid.setdefault(fit.spec.key, []).append(auc.get((m, "fold")))
    return grid


def cv_auc_grid(spark: SparkSession, tables: str, penalty: str = "l2") -> DataFrame:
    """Mean, min and max fold AUC per target, seed and penalty strength."""
    typed = typed_rows(spark, tables)
    seeds = seeds_of(spark, tables)
    with persisted(typed):
        grid = _cv_grid(typed, seeds, penalty)
    rows = []
    for (t, s, lam), values in grid.items():
        vals = [v for v in values if v is not None]
        rows.append((t, s, lam, float(np.mean(vals)) if vals else None,
                     min(vals) if vals else None, max(vals) if vals else None))
    return spark.createDataFrame(
        rows, "target string, seed bigint, reg_param double, mean_auc double, "
              "min_auc double, max_auc double")


def _tuned(typed: DataFrame, seeds, penalty: str) -> list[LogitFit]:
    """For each target and seed, the penalty with the best mean fold AUC, refitted on all training rows."""
    best = {}
    for (t, s, lam), values in _cv_grid(typed, seeds, penalty).items():
        vals = [v for v in values if v is not None]
        mean = float(np.mean(vals)) if vals else float("-inf")
        cur = best.get((t, s))
        if cur is None or mean > cur[1] or (mean == cur[1] and lam < cur[0]):
            best[(t, s)] = (lam, mean)
    specs = [LogitSpec(key=(t, s), target=t, features=tuple(sv.reduced_features(t)), seed=s,
                       penalty=penalty, reg=best[(t, s)][0])
             for t in sv.TARGETS for s in seeds]
    return fit_logistic_batch(typed, specs, KEY)


def penalty_sweep(spark: SparkSession, tables: str, penalty: str = "l2") -> DataFrame:
    """Cross-validated choice of penalty strength, then train and test AUC of the refit."""
    typed = typed_rows(spark, tables)
    seeds = seeds_of(spark, tables)
    with persisted(typed):
        typed.count()
        start = time.time()
        fits = _tuned(typed, seeds, penalty)
        seconds = (time.time() - start) / max(len(fits), 1)
        auc = _auc_of(fits, typed, ("train", "test"))
    rows = [(*fit.spec.key, penalty, fit.spec.reg, auc.get((m, "train")),
             auc.get((m, "test")), seconds) for m, fit in enumerate(fits)]
    return spark.createDataFrame(
        rows, "target string, seed bigint, penalty string, reg_param double, "
              "train_auc double, test_auc double, fit_seconds double")


def risk_deciles(spark: SparkSession, tables: str) -> DataFrame:
    """How many test cases of each target are found by following the highest ridge risks first."""
    typed = typed_rows(spark, tables, materialize=True)
    fits = _tuned(typed, seeds_of(spark, tables), "l2")
    cells = F.array(*(F.struct(F.lit(t).alias("target"), F.lit(s).cast("bigint").alias("seed")) for t, s in (fit.spec.key for fit in fits)))
    scored = score_logistic_batch(typed, fits, KEY, parts=("test",)).select(
        cells[F.col("model")].alias("cell"), F.col("key").alias(KEY), "label", (1 / (1 + F.exp(-F.col("margin")))).alias("risk"))
    table = gains(scored.select("cell.*", KEY, "label", "risk"), ["target", "seed"], "risk", "label", KEY)
    return table.withColumnRenamed("rows", "respondents")


def ridge_sweep(spark: SparkSession, tables: str) -> DataFrame:
    return penalty_sweep(spark, tables, "l2")


def lasso_sweep(spark: SparkSession, tables: str) -> DataFrame:
    return penalty_sweep(spark, tables, "l1")


# --------------------------------------------------------------------------
# Principal components

# The target whose reduced feature set the global components describe.
PCA_REFERENCE_TARGET = sv.TARGETS[0]


def _global_components(typed):
    features = sv.reduced_features(PCA_REFERENCE_TARGET)
    mom = moments_by_group(typed, features)[""]
    values, vectors = principal_components(mom.covariance())
    return features, values, vectors


def pca_components(spark: SparkSession, tables: str) -> DataFrame:
    """Unit loadings of every component over all valid rows (sign-fixed)."""
    features, _, vectors = _global_components(typed_rows(spark, tables))
    rows = [(i + 1, f, float(vectors[j, i])) for i in range(vectors.shape[1])
            for j, f in enumerate(features)]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def pca_variance(spark: SparkSession, tables: str) -> DataFrame:
    _, values, _ = _global_components(typed_rows(spark, tables))
    total = float(values.sum())
    cum = np.cumsum(values) / total
    rows = [(i + 1, float(v), float(v / total), float(cum[i])) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "component int, eigenvalue double, share double, cumulative_share double")


def pca_projection(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """Uncentred projection of every valid row onto the top ``k`` components."""
    typed = typed_rows(spark, tables)
    features, _, vectors = _global_components(typed)
    if k > len(features):
        raise ValueError(f"k={k} exceeds the {len(features)} features")
    comps = []
    for i in range(k):
        total = F.lit(0.0)
        for j, f in enumerate(features):
            total = total + F.col(f).cast("double") * F.lit(float(vectors[j, i]))
        comps.append(total)
    return typed.select(KEY, F.array(*comps).alias("pca"))


def _pca_specs(typed, seeds, ks):
    """Per (target, seed, k): logistic on the top k components of training rows."""
    mom = training_moments(typed, KEY, sv.COLUMNS, seeds)
    specs = []
    for t in sv.TARGETS:
        feats = sv.reduced_features(t)
        idx = [sv.COLUMNS.index(f) for f in feats]
        for s in seeds:
            cov = mom[s].covariance()[np.ix_(idx, idx)]
            _, vectors = principal_components(cov)
            for k in ks:
                if k > len(feats):
                    raise ValueError(f"k={k} exceeds the {len(feats)} features")
                specs.append(LogitSpec(key=(t, s, k), target=t, features=tuple(feats), seed=s,
                                       projection=vectors[:, :k].copy()))
    return specs


def _pca_results(spark, tables, ks):
    typed = typed_rows(spark, tables)
    seeds = seeds_of(spark, tables)
    with persisted(typed):
        typed.count()
        start = time.time()
        specs = _pca_specs(typed, seeds, ks)
        fits = fit_logistic_batch(typed, specs, KEY)
        seconds = (time.time() - start) / max(len(specs), 1)
        scores = score_logistic_batch(typed, fits, KEY).persist()
        try:
            pred = F.when(F.col("margin") > 0, 1).otherwise(0)
            acc = {(r["model"], r["part"]): r["accuracy"] for r in scores.groupBy(
                "model", "part").agg(F.avg(F.when(pred == F.col("label"), 1.0).otherwise(0.0))
                                     .alias("accuracy")).collect()}
            auc = {(r["model"], r["part"]): r["auc"] for r in metrics.auc_by(
                scores, ["model", "part"], "margin", "label").collect()}
        finally:
            scores.unpersist()
    return specs, acc, auc, seconds


def pca_logistic_sweep(spark: SparkSession, tables: str, ks=(20, 30)) -> DataFrame:
    specs, acc, auc, seconds = _pca_results(spark, tables, ks)
    rows = [(s.key[0], s.key[1], s.key[2], acc.get((m, "train")), acc.get((m, "test")),
             auc.get((m, "train")), auc.get((m, "test")), seconds) for m, s in enumerate(specs)]
    return spark.createDataFrame(
        rows, "target string, seed bigint, k int, train_accuracy double, test_accuracy double, "
              "train_auc double, test_auc double, fit_seconds double")


def pca_k_curve(spark: SparkSession, tables: str, ks=tuple(range(5, 50, 5))) -> DataFrame:
    specs, acc, auc, seconds = _pca_results(spark, tables, ks)
    rows = [(s.key[0], s.key[1], s.key[2], acc.get((m, "train")), acc.get((m, "test")),
             auc.get((m, "test")), seconds) for m, s in enumerate(specs)]
    return spark.createDataFrame(
        rows, "target string, seed bigint, k int, train_accuracy double, test_accuracy double, "
              "test_auc double, fit_seconds double")


def selected_feature_models(spark: SparkSession, tables: str) -> DataFrame:
    """Logistic regression and naive Bayes on each target's ten best-correlated features."""
    from wideml.plans.ranking import survey_pearson_top

    typed = typed_rows(spark, tables)
    seeds = seeds_of(spark, tables)
    with persisted(typed):
        top = survey_pearson_top(typed)
        cells = compare_classifiers(typed, KEY, sv.TARGETS, top.__getitem__, seeds, ("LogisticRegression", "NaiveBayes"), with_auc=False)
    return cells.select("model", "target", "seed", "train_accuracy", "test_accuracy")
