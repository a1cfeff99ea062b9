"""Feature-table, training, tuning, bundle and scoring jobs.

The classifier that scores the history is fitted by MLlib on all training rows. Searches and
cross-validation fit many smaller models side by side, see :mod:`cardrisk.operators.search`.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.columns import NUMERIC_INPUTS, V_COLUMNS
from cardrisk.operators import boosting
from cardrisk.operators import metrics as m
from cardrisk.operators import model as md
from cardrisk.operators import oversample as ov
from cardrisk.operators import pipeline as pl
from cardrisk.operators import search as se
from cardrisk.operators import validate
from cardrisk.operators.clean import deduplicate_content, drop_missing
from cardrisk.operators.explain import explained
from cardrisk.operators.registry import serving_version
from cardrisk.operators.sampling import stratified_folds
from cardrisk.plans.common import history, training_rows
from cardrisk.session import exists, fresh_dir, shared_dir, stage, stored
from cardrisk.sources.history import with_split
from cardrisk.sources.tables import read_table

# Settings of the bundle that scoring jobs train when none is saved yet for a data folder.
BUNDLE_PARAMS = {"trees": 100, "depth": 5, "rate": 0.1}


def labelled_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with a label and their split ('train', 'val', 'test')."""
    h = with_split(history(spark, data_dir), read_table(spark, data_dir, "model_scores"))
    return h.filter(F.col("Class").isNotNull())


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered 46-column model input for every history row, fitted on training rows."""
    rows = with_split(history(spark, data_dir), read_table(spark, data_dir, "model_scores"))
    state = pl.fit_chain(training_rows(spark, data_dir))
    return pl.apply_chain(rows, state, keep=("txn_id", "split", "Class"))


def classifier(spark: SparkSession, data_dir: str, params: dict | None = None):
    """The classifier fitted on a data folder's training rows, saved with its feature order.

    A saved one is reused only for the very same training rows and settings.
    """
    from pyspark.ml.classification import GBTClassificationModel

    p = {**md.DEFAULTS, **(params or {})}
    path = f"{shared_dir(spark)}/classifiers/{_bundle_key(training_digest(spark, data_dir), p)}"
    if exists(spark, f"{path}/model/metadata"):
        return GBTClassificationModel.load(f"{path}/model")
    train = training_rows(spark, data_dir, [*NUMERIC_INPUTS, "Class"]).filter(F.col("Class").isNotNull())
    model = md.fit_gbt(stored(train, "training-rows"), NUMERIC_INPUTS, params=p)
    spark.createDataFrame([(json.dumps({"features": NUMERIC_INPUTS, "params": p}),)], "json string").coalesce(1).write.mode(
        "overwrite").text(f"{path}/features.json")
    model.write().overwrite().save(f"{path}/model")
    return model


def train_classifier(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """Fit the boosted trees on training rows (positives up-weighted) and score every history row."""
    model = classifier(spark, data_dir, params)
    return md.score(model, history(spark, data_dir), NUMERIC_INPUTS)


def feature_importance(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """Split count, mean gain and mean cover per feature of the fitted trees, top twenty by gain."""
    return md.importance(classifier(spark, data_dir, params), NUMERIC_INPUTS, spark)


def explain_flagged_transactions(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """For every transaction that the classifier flags, how much each input moved its score."""
    return explained(classifier(spark, data_dir, params), history(spark, data_dir, columns=NUMERIC_INPUTS), NUMERIC_INPUTS)


def search_sample(rows: DataFrame, features: Sequence[str], k: int = 5, max_rows: int = boosting.MAX_ROWS) -> DataFrame:
    """At most ``max_rows`` labelled rows with their ``weight`` and their stratified ``fold``."""
    columns = [c for c in dict.fromkeys(["txn_id", *features, "Class"])]
    return stored(boosting.bounded_sample(stratified_folds(rows.select(*columns), k=k), max_rows), "search-sample")


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5, params: dict | None = None) -> DataFrame:
    """Average precision of the boosted trees over stratified folds; only the fitting part of a fold is oversampled."""
    return fold_summary(search_sample(training_rows(spark, data_dir), NUMERIC_INPUTS, k), NUMERIC_INPUTS, params, k)


def fold_summary(sample: DataFrame, features: Sequence[str], params: dict | None, k: int) -> DataFrame:
    found = se.fold_precisions(se.oversampled_folds(sample, features, {"auto": 1.0}, k), features, params).collect()
    return sample.sparkSession.createDataFrame([se.summary([r.ap for r in found])],
                                               "cv_auprc_mean double, cv_auprc_std double, cv_auprc_min double, cv_auprc_max double")


def balancing_comparison(spark: SparkSession, data_dir: str, k: int = 5, params: dict | None = None) -> DataFrame:
    """Average precision over the same folds without, with half and with full oversampling of frauds."""
    ratios = {"none": None, "0.5": 0.5, "auto": 1.0}
    complete = drop_missing(training_rows(spark, data_dir), [*V_COLUMNS, "Amount", "Class"])
    sample = search_sample(complete, [*V_COLUMNS, "Amount"], k)
    found = se.fold_precisions(se.oversampled_folds(sample, [*V_COLUMNS, "Amount"], ratios, k), [*V_COLUMNS, "Amount"], params).collect()
    rows = []
    for setting in ratios:
        ap_mean, ap_std, _, _ = se.summary([r.ap for r in found if r.setting == setting])
        rows.append((setting, sum(r.synthetic for r in found if r.setting == setting), ap_mean, ap_std))
    best = max(rows, key=lambda r: -1.0 if r[2] is None else r[2])  # the first of equals
    return spark.createDataFrame([(*r, r is best) for r in rows], "setting string, synthetic bigint, ap_mean double, ap_std double, best boolean")


def tune_hyperparameters(spark: SparkSession, data_dir: str, n_trials: int = 50, store: str | None = None) -> DataFrame:
    """Fifty trials of boosted-tree settings scored by mean fold average precision, with median pruning.

    Finished fits are kept in the folder ``store``; a search that starts there again goes on from them.
    """
    store = store or f"{shared_dir(spark)}/searches/{_bundle_key(training_digest(spark, data_dir), {'trials': n_trials})}"
    trials = se.search(search_sample(training_rows(spark, data_dir), NUMERIC_INPUTS), NUMERIC_INPUTS, store, n_trials)
    return trial_table(spark, trials)


def trial_table(spark: SparkSession, trials: list[dict]) -> DataFrame:
    rows = [(x["trial"], json.dumps(x["params"], sort_keys=True), x["mean_ap"], x["pruned"], x["best"]) for x in trials]
    return spark.createDataFrame(rows, "trial int, params string, mean_ap double, pruned boolean, best boolean")


def training_digest(spark: SparkSession, data_dir: str) -> str:
    """A fingerprint of the content of a data folder's training rows; it changes whenever they do."""
    return content_digest(training_rows(spark, data_dir))


def content_digest(rows: DataFrame) -> str:
    r = rows.agg(F.count(F.lit(1)), *[F.sum(F.xxhash64(F.lit(seed), *rows.columns).cast("decimal(38,0)")) for seed in (1, 2)]).first()
    return "/".join(map(str, r))


def _bundle_key(data: str, params: dict) -> str:
    return hashlib.sha1(json.dumps([data, params], sort_keys=True).encode()).hexdigest()[:16]


def build_bundle(spark: SparkSession, data_dir: str, path: str, params: dict | None = None):
    """Fit the feature chain and classifier on training rows and save them with the serving version's threshold and label."""
    # Fitting reads the rows many times: the history is put together once.
    train = stored(training_rows(spark, data_dir, [*NUMERIC_INPUTS, "Class"]).filter(F.col("Class").isNotNull()), "training-rows")
    state = pl.fit_chain(train)
    feats = pl.apply_chain(train, state, keep=("txn_id", "Class"))
    model = md.fit_gbt(feats, state["features"], params=params or BUNDLE_PARAMS)
    serving = serving_version(read_table(spark, data_dir, "model_versions"))
    pl.save_bundle(spark, path, state, model, serving["threshold"], serving["model_version"])
    return state, model


def bundle_path(spark: SparkSession, data_dir: str, params: dict | None = None) -> str:
    """The saved bundle for a data folder, trained on first use and again when its training rows change."""
    path = f"{shared_dir(spark)}/bundles/{_bundle_key(training_digest(spark, data_dir), params or BUNDLE_PARAMS)}"
    if not exists(spark, f"{path}/model/metadata"):
        build_bundle(spark, data_dir, path, params)
    return path


def score_rows(df: DataFrame, meta: dict, model) -> DataFrame:
    """Scored rows: probability (6 decimals, rounded after the decision), prediction, is_fraud, threshold, version.

    Rows failing the input rules keep a row with NULL probability and prediction.
    """
    state = meta["state"]
    ok = validate.is_valid()
    staged = df.withColumn("__ok", ok)
    feats = pl.apply_chain(staged, state, keep=("txn_id", "__ok", "__row"))
    scored = md.score(model, feats, state["features"], keep=("txn_id", "__ok", "__row"))
    prob = F.when(F.col("__ok"), F.col("probability"))
    pred, fraud, rounded = md.decide(prob, meta["threshold"])
    return scored.select(
        "__row", "txn_id", rounded.alias("probability"), pred.alias("prediction"), F.coalesce(fraud, F.lit(False)).alias("is_fraud"),
        F.lit(float(meta["threshold"])).alias("threshold"), F.lit(meta["version"]).alias("model_version"))


def score_history_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every delivered transaction with the saved bundle and write predictions as CSV beside the ids."""
    meta, model = pl.load_bundle(spark, bundle_path(spark, data_dir))
    raw = read_table(spark, data_dir, "card_txns").withColumn("__row", F.monotonically_increasing_id())
    out = score_rows(raw, meta, model).drop("__row")
    target = out_dir or fresh_dir(spark, "predictions")
    out.write.option("header", True).csv(target)
    return out


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload in a new session without refitting, and score both ways."""
    path = fresh_dir(spark, "bundle")
    state, model = build_bundle(spark, data_dir, path)
    h = history(spark, data_dir)
    saved = md.score(model, pl.apply_chain(h, state), state["features"]).withColumnRenamed("probability", "probability_saved")
    other = spark.newSession()
    meta, loaded_model = pl.load_bundle(other, path)
    h2 = history(other, data_dir)
    loaded = md.score(loaded_model, pl.apply_chain(h2, meta["state"]), meta["state"]["features"]).withColumnRenamed(
        "probability", "probability_loaded")
    # Scores from the other session come back through storage, as another job would read them.
    scored = fresh_dir(spark, "bundle-scores")
    loaded.write.parquet(scored)
    out = saved.join(spark.read.parquet(scored), "txn_id")
    return out.select("txn_id", "probability_saved", "probability_loaded", F.lit(float(meta["threshold"])).alias("threshold"),
                      F.lit(meta["version"]).alias("model_version"))


def train_fraud_model(spark: SparkSession, data_dir: str, n_trials: int = 50, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Drift check, search, cross-validation, fit, threshold on validation rows, test metrics, release gate, and save unless blocked.

    Every step leaves its table in ``out_dir``. A run that starts there again, after a failure or with the same data,
    takes up finished steps; without ``out_dir``, the folder belongs to the content of the data. The trees are fitted on a bounded sample
    (``boosting.MAX_ROWS``); thresholds and metrics cover all rows.
    """
    from cardrisk.plans.evaluation import split_drift_flags

    rows = labelled_splits(spark, data_dir)
    digest = _bundle_key(content_digest(rows), {"trials": n_trials, "folds": k})
    target = out_dir or f"{shared_dir(spark)}/fraud-models/{digest}"
    step = lambda name, make: stage(spark, f"{target}/{name}", make)
    step("drift", lambda: split_drift_flags(spark, data_dir))

    rows = step("rows", lambda: rows)
    state = json.loads(step("chain", lambda: spark.createDataFrame([(json.dumps(pl.fit_chain(rows.where("split = 'train'"))),)], "state string")).first().state)
    features = [*state["features"], "Time"]
    feats = step("features", lambda: pl.apply_chain(rows, state, keep=("txn_id", "split", "Class", "Time")))
    sample = step("sample", lambda: search_sample(feats.where("split = 'train'"), features, k))
    trials = step("trials", lambda: trial_table(spark, se.search(sample, features, f"{target}/fits", n_trials, k)))
    params = json.loads(trials.where("best").first().params)
    step("cross_validation", lambda: fold_summary(sample, features, params, k))
    model = boosting.Trees.from_json(step("trees", lambda: boosting.fitted(sample, features, params)).first().model)

    scored = step("scores", lambda: boosting.score(model, feats, features, keep=("txn_id", "split", "Class")))
    scored = scored.withColumn("label", F.col("Class")).withColumn("g", F.lit(1))
    best = m.best_threshold(scored.where("split = 'val'"), ["g"])
    found = best.first()
    threshold = found["threshold"] if found else 0.5
    test = scored.where("split = 'test'")
    counts = m.decision_metrics(m.confusion_counts(test, best, ["g"])).first()
    ranks = m.ranking_metrics(test, ["g"]).first()
    precision = counts["precision"] if counts else 0.0
    status = "APPROVED" if precision >= m.GATE_PRECISION else "BLOCKED"
    if status == "APPROVED":
        release = {"features": features, "state": state, "threshold": threshold, "version": f"trained-{digest}"}
        step("release", lambda: spark.createDataFrame([(json.dumps(release), model.to_json())], "about string, model string"))
    row = (float(threshold), ranks["roc_auc"] if ranks else None, ranks["average_precision"] if ranks else None,
           precision, counts["recall"] if counts else 0.0, counts["f1"] if counts else 0.0, test.count(), status)
    return spark.createDataFrame([row], "threshold double, roc_auc double, average_precision double, precision double, "
                                        "recall double, f1 double, n_test bigint, status string")


def prepare_training_data(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split, clean, profile, engineer and oversample, writing each split's table.

    Returns the written feature table (all splits, synthetic rows marked) read back.
    """
    from cardrisk.operators import profile as prof

    target = out_dir or fresh_dir(spark, "training-data")
    rows = labelled_splits(spark, data_dir).checkpoint()
    deduped = deduplicate_content(rows.filter(F.col("split") == "train")).drop("copies").withColumn("split", F.lit("train"))
    train = drop_missing(deduped, NUMERIC_INPUTS + ["Class"])
    prof.class_distribution(train).write.parquet(f"{target}/profile/class_distribution")
    prof.describe_columns(train).write.parquet(f"{target}/profile/describe_columns")
    state = pl.fit_chain(train)
    spark.createDataFrame([(json.dumps(state),)], "json string").coalesce(1).write.text(f"{target}/feature_state")
    held = rows.filter(F.col("split") != "train")
    feats = pl.apply_chain(train.unionByName(held), state, keep=("txn_id", "split", "Class"))
    ftrain = feats.filter(F.col("split") == "train").drop("split")
    free = rows.agg(F.max("txn_id")).first()[0] + 1  # held-out rows keep their ids too
    balanced = ov.smote(ftrain, state["features"], first_id=free).withColumn("split", F.lit("train"))
    others = feats.filter(F.col("split") != "train").withColumn("synthetic", F.lit(False))
    out = balanced.unionByName(others.select(*balanced.columns))
    out.write.partitionBy("split").parquet(f"{target}/features")
    return spark.read.parquet(f"{target}/features")
