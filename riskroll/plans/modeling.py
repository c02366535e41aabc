"""Training, tuning, evaluation and scoring jobs on the applicant table."""

from __future__ import annotations

import hashlib
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.operators import metrics, models, oversampling, sampling, selection
from riskroll.operators.boosting import TreeParams
from riskroll.operators.conform import REQUEST_FIELDS
from riskroll.operators.linear import LinearScorer, fit_modified_huber
from riskroll.operators.models import ScoringModel
from riskroll.operators.tuning import Choice, Range, suggest
from riskroll.plans.profiles import numeric_features
from riskroll.plans.serving import store_selection, template_record
from riskroll.session import fresh_path, path_exists, shared_dir, stored
from riskroll.sources.tables import read_table

DEFAULT_SEED = 42
KEY, LABEL = "SK_ID_CURR", "TARGET"


def applicants(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "application_train")


def model_features(df: DataFrame) -> list[str]:
    """Numeric applicant columns except the key and the label."""
    return [c for c in numeric_features(df, exclude=(LABEL,)) if c != KEY]


def with_split(app: DataFrame, seed: int) -> DataFrame:
    return stored(sampling.split_train_test(app, KEY, seed), "split")


# ---- single fits -------------------------------------------------------------

def train_boosted_trees(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                        params: TreeParams | None = None) -> DataFrame:
    """Fit boosted trees on the training split; probabilities of the held-out fifth."""
    app = with_split(applicants(spark, root), seed)
    params = params or TreeParams(seed=seed)
    m = models.fit_scoring_model(app.where(F.col("split") == "train"), model_features(app), params)
    test = app.where(F.col("split") == "test")
    return m.transform(test).select(KEY, F.col(LABEL).cast("int").alias(LABEL), "probability")


def _model_dir(app: DataFrame, name: str) -> str:
    """Where the model of these applicants is kept; other rows give another folder.

    A folder that a broken save left unfinished is passed over.
    """
    state = app.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("*"))).first()
    tag = hashlib.sha1(repr((tuple(state), app.columns)).encode()).hexdigest()[:16]
    spark, attempt = app.sparkSession, 0
    while True:
        path = f"{shared_dir(spark)}/models/{name}-{tag}-{attempt}"
        if saved(spark, path) or not path_exists(spark, path):
            return path
        attempt += 1


def saved(spark: SparkSession, path: str) -> bool:
    """Whether a model was saved there to the end."""
    return path_exists(spark, f"{path}/_SUCCESS")


def served_model(app: DataFrame, threshold: float = 0.5, seed: int = DEFAULT_SEED) -> ScoringModel:
    """The model that ``train_and_evaluate`` reports on: fitted on the undersampled training split."""
    split = with_split(app, seed)
    train = sampling.undersample(split.where(F.col("split") == "train").drop("split"), KEY, LABEL, seed)
    return models.fit_scoring_model(train, model_features(app), TreeParams(seed=seed), LABEL, threshold)


def saved_model(spark: SparkSession, root: str, path: str | None = None) -> ScoringModel:
    """Load the model saved at ``path``; without one, the served model of these tables, fitted and saved on first use."""
    if path is None:
        app = applicants(spark, root)
        path = _model_dir(app, "served")
        if not saved(spark, path):
            served_model(app).save(path)
    return ScoringModel.load(spark, path)


def score_applicants_batch(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Probability of default and thresholded decision of every applicant."""
    m = saved_model(spark, root, model_path)
    return m.transform(applicants(spark, root)).select(KEY, "probability", "prediction")


def model_roundtrip(spark: SparkSession, root: str, threshold: float = 0.5, out_dir: str | None = None) -> DataFrame:
    """Fit the served model, save it (scaler, trees, threshold, feature order) to one folder, reload it, score everyone."""
    app = applicants(spark, root)
    m = served_model(app, threshold)
    path = out_dir or fresh_path(spark, "model")
    m.save(path)
    back = ScoringModel.load(spark, path)
    if back.features != m.features or back.threshold != m.threshold:
        raise RuntimeError("reloaded model differs from the saved one")
    return back.transform(app).select(KEY, "probability", "prediction")


# ---- cross-validation and tuning ---------------------------------------------------

def _with_folds(app):
    return stored(sampling.stratified_folds(app, KEY, LABEL), "folds")


def _cv_rows(spark, per_fold):
    rows = []
    for m in ("label_auc", "accuracy", "gain"):
        vals = [f[m] for f in per_fold]
        for f in per_fold:
            rows.append((int(f["fold"]), m, f[m]))
        ok = [v for v in vals if v is not None]
        rows.append((-1, m, sum(ok) / len(ok) if len(ok) == len(vals) and ok else None))
    return spark.createDataFrame(rows, "fold int, metric string, value double")


def cross_validate(spark: SparkSession, root: str, params: TreeParams | None = None,
                   threshold: float = 0.5) -> DataFrame:
    """Label AUC, accuracy and gain of boosted trees on each of four stratified folds, and their means."""
    app = _with_folds(applicants(spark, root))
    per = models.cross_validate(app, model_features(app), params or TreeParams(), threshold)
    return _cv_rows(spark, per)


def mean_gain_loss(per_fold: list[dict]) -> float:
    return 1.0 - sum(f["gain"] for f in per_fold) / len(per_fold)


def cv_gain_loss(spark: SparkSession, root: str, params: TreeParams | None = None,
                 threshold: float = 0.5) -> DataFrame:
    """One minus the mean normalized gain over four stratified folds."""
    app = _with_folds(applicants(spark, root))
    loss = mean_gain_loss(models.cross_validate(app, model_features(app), params or TreeParams(), threshold))
    return spark.createDataFrame([(float(threshold), loss)], "threshold double, loss double")


SPACE = {
    "n_estimators": Range(200, 800, 200),
    "class_weight": Choice(("none", "balanced")),
    "max_depth": Range(2, 30, 2),
    "learning_rate": Range(0.005, 0.2, log=True),
    "subsample": Range(0.2, 1.0, 0.2),
    "num_leaves": Range(4, 100, 4),
    "reg_alpha": Range(0.1, 1.0, 0.1),
    "reg_lambda": Range(0.1, 1.0, 0.1),
    "threshold": Range(0.0, 1.0, 0.025),
}
WHOLE = ("n_estimators", "max_depth", "num_leaves")
TRIALS_AT_ONCE = 5


def search(app: DataFrame, features, trials: int, seed: int) -> list[dict]:
    """Try settings and find each one's gain loss over the folds of ``app``.

    The first trials are random, later ones follow the losses found so far.  A few trials are chosen at a time, and all
    their models grow in the same passes.
    """
    rng = random.Random(seed)
    parts = models.fold_parts(app)
    done: list[dict] = []
    while len(done) < trials:
        draws = [suggest(SPACE, done, rng) for _ in range(min(TRIALS_AT_ONCE, trials - len(done)))]
        draws = [{k: int(v) if k in WHOLE else v for k, v in d.items()} for d in draws]
        settings = [TreeParams(**{k: v for k, v in d.items() if k != "threshold"}, seed=seed) for d in draws]
        plans = [(f, p) for p in settings for f in range(len(parts))]
        fitted = models.fit_scoring_models([train for train, _ in parts], features, plans, LABEL)
        losses = []
        for i, d in enumerate(draws):
            of_trial = [replace(m, threshold=d["threshold"]) for m in fitted[i * len(parts):(i + 1) * len(parts)]]
            losses.append(mean_gain_loss(models.score_folds(of_trial, parts, LABEL)))
        done += [dict(d, trial=len(done) + i, loss=loss) for i, (d, loss) in enumerate(zip(draws, losses), 1)]
    best = min(done, key=lambda d: (d["loss"], d["trial"]))
    return [dict(d, best=d is best) for d in done]


def hyperparameter_search(spark: SparkSession, root: str, trials: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Guided search over the tuning grid by cross-validated gain loss; all trials and the best."""
    app = _with_folds(applicants(spark, root))
    return _trial_rows(spark, search(app, model_features(app), trials, seed))


def _trial_rows(spark: SparkSession, done: list[dict]) -> DataFrame:
    cols = ["trial", "n_estimators", "class_weight", "max_depth", "learning_rate", "subsample", "num_leaves",
            "reg_alpha", "reg_lambda", "threshold", "loss", "best"]
    return spark.createDataFrame(
        [tuple(d[c] for c in cols) for d in done],
        "trial int, n_estimators int, class_weight string, max_depth int, learning_rate double, subsample double, "
        "num_leaves int, reg_alpha double, reg_lambda double, threshold double, loss double, best boolean")


# ---- train and evaluate -------------------------------------------------------

def evaluate_holdout(scored: DataFrame) -> dict:
    """Test metrics from (TARGET, probability, prediction)."""
    s = stored(scored.select(F.col(LABEL).alias("label"), F.col("probability").alias("score"), "prediction"), "scores")
    cm = metrics.confusion_counts(s).first()
    tn, fp, fn, tp = cm["tn"], cm["fp"], cm["fn"], cm["tp"]
    n, pos, neg = tn + fp + fn + tp, tp + fn, tn + fp
    auc = metrics.roc_auc(s).first()["auc"]
    pr = metrics.pr_auc(s).first()["pr_auc"]
    brier = metrics.brier(s).first()["brier"]
    return {
        "test_gain": (10 * tp + tn) / (10 * pos + neg) if n else None,
        "test_accuracy": (tp + tn) / n if n else None,
        "test_roc_auc": auc, "test_pr_auc": pr, "test_brier": brier,
        "test_prevalence": pos / n if n else None,
    }


def oversample_border(rows: DataFrame, features, seed: int = DEFAULT_SEED) -> DataFrame:
    """Applicants, missing cells filled, with synthetic defaulting ones near the class border; in the features' own units."""
    med, scale = models.fit_prep(rows, features)
    med = {c: med.get(c) or 0.0 for c in features}
    scale = {c: scale.get(c) or 1.0 for c in features}
    scaled = rows.selectExpr(KEY, LABEL, *models.prep_columns(features, med, scale))
    out = oversampling.border_oversample(scaled, KEY, LABEL, models.input_columns(features), seed)
    return out.select(LABEL, *((F.col(f"_x{i}") * scale[c] + med[c]).alias(c) for i, c in enumerate(features)), "synthetic")


def borderline_smote(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """All applicants and synthetic defaulting ones near the class border, up to 0.66 for each other applicant."""
    app = applicants(spark, root)
    return oversample_border(app, model_features(app), seed)


RESAMPLING = {
    "none": lambda rows, features, seed: rows,
    "undersample": lambda rows, features, seed: sampling.undersample(rows, KEY, LABEL, seed),
    "borderline": oversample_border,
}


def _fit_linear_models(training: list[DataFrame], features, threshold: float) -> list[LinearScorer]:
    def one(rows):
        theta, _, med, scale = fit_linear(rows, features)
        return LinearScorer(theta, features, med, scale, threshold)

    with ThreadPoolExecutor(max_workers=4) as ex:
        return list(ex.map(one, training))


def fit_and_evaluate(app: DataFrame, features, kinds=("boosted_trees",), modes=("undersample",), threshold: float = 0.5,
                     params: TreeParams | None = None, seed: int = DEFAULT_SEED) -> dict:
    """Hold out a fifth, cross-validate on the rest (resampling inside each training fold), fit on the
    resampled training rows, evaluate the holdout: (model, metrics) for each (kind of model, way of resampling)."""
    split = with_split(app, seed)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    parts = models.fold_parts(_with_folds(train))
    training = [stored(RESAMPLING[mode](rows, features, seed), "resampled")
                for mode in modes for rows in [*(rows for rows, _ in parts), train]]
    out = {}
    for kind in kinds:
        if kind == "boosted_trees":
            plans = [(i, params or TreeParams(seed=seed)) for i in range(len(training))]
            fitted = models.fit_scoring_models(training, features, plans, LABEL, threshold)
        elif kind == "modified_huber":
            fitted = _fit_linear_models(training, features, threshold)
        else:
            raise ValueError(f"unknown model {kind}")
        for i, mode in enumerate(modes):
            *of_folds, model = fitted[i * (len(parts) + 1):(i + 1) * (len(parts) + 1)]
            per = models.score_folds(of_folds, parts, LABEL)
            means = {f"cv_{k}": sum(f[k] for f in per) / len(per) for k in ("label_auc", "accuracy", "gain")}
            out[kind, mode] = (model, means | evaluate_holdout(model.transform(test)))
    return out


COMPARED_MODELS = ("boosted_trees", "modified_huber")


def compare_models(spark: SparkSession, root: str, threshold: float = 0.5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train-and-evaluate metrics of every model and way of resampling, one row per metric."""
    app = applicants(spark, root)
    found = fit_and_evaluate(app, model_features(app), COMPARED_MODELS, RESAMPLING, threshold, seed=seed)
    rows = [(kind, mode, k, None if v is None else float(v)) for (kind, mode), (_, res) in found.items() for k, v in res.items()]
    return spark.createDataFrame(rows, "model string, sampling string, metric string, value double")


def train_and_evaluate(spark: SparkSession, root: str, sampling_mode: str = "undersample", threshold: float = 0.5,
                       out_dir: str | None = None) -> DataFrame:
    """Holdout metrics of boosted trees with scaling (and undersampling) fitted on training rows only."""
    app = applicants(spark, root)
    found = fit_and_evaluate(app, model_features(app), modes=(sampling_mode,), threshold=threshold)
    (model, res), = found.values()
    model.save(out_dir or fresh_path(spark, "trained-model"))
    return spark.createDataFrame(list(res.items()), "metric string, value double")


# ---- streaming -------------------------------------------------------------

def request_model(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> ScoringModel:
    """The model over the request payload fields, fitted on the training split and saved on first use."""
    app = applicants(spark, root)
    path = _model_dir(app, "requests")
    if not saved(spark, path):
        train = with_split(app, seed).where(F.col("split") == "train")
        texts = [n for n, t in REQUEST_FIELDS if t == "string"]
        models.fit_scoring_model(train, [n for n, _ in REQUEST_FIELDS], TreeParams(seed=seed), categorical=texts).save(path)
    return ScoringModel.load(spark, path)


def score_request_stream(spark: SparkSession, root: str, template_id: int | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Stream the request log through conforming, retry removal and scoring; the score table."""
    from riskroll.streaming.scoring import read_scores, run_request_stream

    model = request_model(spark, root)
    template = template_record(applicants(spark, root), template_id)
    out = out_dir or fresh_path(spark, "request-stream")
    q = run_request_stream(spark, root.rstrip("/"), "score_requests.parquet", model, template, out)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return read_scores(spark, out)


# ---- linear model ----------------------------------------------------------

def fit_linear(train: DataFrame, features):
    """Fill and scale with training medians and IQR, then fit the modified-Huber model.
    Returns (weights, objective, medians, scales)."""
    med, scale = models.fit_prep(train, features)
    rows = train.selectExpr(LABEL, *models.prep_columns(features, med, scale))
    cols = [f"_x{i}" for i in range(len(features))]
    theta, J = fit_modified_huber(rows, cols, LABEL)
    return theta, J, med, scale


def train_modified_huber(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Weights of the penalized modified-Huber classifier on scaled training applicants."""
    app = with_split(applicants(spark, root), seed)
    feats = model_features(app)
    theta, _, _, _ = fit_linear(app.where(F.col("split") == "train"), feats)
    rows = [(f, float(w)) for f, w in zip(feats, theta[:-1])] + [("(intercept)", float(theta[-1]))]
    return spark.createDataFrame(rows, "feature string, weight double")


# ---- feature selection -----------------------------------------------------------

def shadow_tests(app: DataFrame, features, seed: int = 1, max_rounds: int | None = None) -> list[dict]:
    """Hits, rounds and decision of each feature in shadow tests on the rows of ``app``.

    Missing cells are filled with the column median first (the trees need complete rows); shadows are
    permutations of the filled columns.
    """
    med, _ = models.fit_prep(app, features)
    filled = app.selectExpr(KEY, LABEL, *models.prep_columns(features, med, {}))
    rows = selection.boruta(filled, KEY, LABEL, models.input_columns(features), seed=seed,
                            max_rounds=max_rounds or selection.MAX_ROUNDS)
    return [dict(r, feature=name) for r, name in zip(rows, features)]


def boruta_select(spark: SparkSession, root: str, seed: int = 1, max_rounds: int | None = None) -> DataFrame:
    """Per applicant feature: shadow-test hits, rounds, decision and whether it is kept."""
    app = applicants(spark, root)
    rows = shadow_tests(app, model_features(app), seed, max_rounds)
    return spark.createDataFrame(
        [(r["feature"], r["hits"], r["rounds"], r["decision"], r["kept"]) for r in rows],
        "feature string, hits int, rounds int, decision string, kept boolean")


def select_tune_refit(spark: SparkSession, root: str, trials: int = 5, seed: int = DEFAULT_SEED,
                      max_rounds: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Choose features, tune on them, fit the final model and save all of it; the trials and the features used.

    Only the training split is learnt from.  Shadow tests on its undersampled rows choose the features; where
    they confirm none, all stay.  Trials are compared by cross-validated gain, and the best settings are
    fitted again on the undersampled rows.  ``out_dir`` (by default a new shared folder) gets the selected
    tables of all applicants (``feat_select``, ``feat_select_x``, ``feat_select_y``) and the model (``model``).
    """
    app = applicants(spark, root)
    train = with_split(app, seed).where(F.col("split") == "train").drop("split")
    balanced = stored(sampling.undersample(train, KEY, LABEL, seed), "resampled")
    tested = shadow_tests(balanced, model_features(app), seed, max_rounds)
    chosen = [r["feature"] for r in tested if r["kept"]] or model_features(app)
    out_dir = out_dir or fresh_path(spark, "tuned-model")
    store_selection(app, chosen, out_dir)

    done = search(_with_folds(train.select(KEY, LABEL, *chosen)), chosen, trials, seed)
    best = next(d for d in done if d["best"])
    settings = TreeParams(**{k: v for k, v in best.items() if k not in ("threshold", "trial", "loss", "best")}, seed=seed)
    models.fit_scoring_model(balanced, chosen, settings, LABEL, best["threshold"]).save(f"{out_dir}/model")
    return _trial_rows(spark, done).withColumn("features", F.array(*map(F.lit, chosen)))
