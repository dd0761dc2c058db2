"""Named jobs over a folder of input tables.

Each job takes a session and the folder holding the Parquet tables
(``transactions.parquet``, ``feature_requests.parquet``, ...) and returns
the job's result as a DataFrame. Jobs that write tables, models or stream
output put them under the session's work folder (see ``session.work_dir``).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from riskspark.functions.timestamps import parse_start_time, time_parts as utc_time_parts
from riskspark.functions.scoring import credit_score as score_of
from riskspark.operators import binning, drift, explanations, features, metrics, migration, models, rfm, runs, segments, splits, vocabulary
from riskspark.plans import backtest, leaderboard, outcomes as loan_outcomes, scorecard as scorecards, scoring, training_data
from riskspark.streaming import rfm_stream as rfm_streaming, score_stream as score_streaming
from riskspark.session import cut_lineage, new_folder, shared_dir
from riskspark.sources import run_store, transactions as tx_source
from riskspark.sources.tables import read_table, table_path


def _transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transactions")


def reference_date(spark: SparkSession, folder: str) -> DataFrame:
    """The default reference date: the latest start time over every transaction."""
    return rfm.reference_date(_transactions(spark, folder))


def recency_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: last start time and whole days from it to the reference date."""
    return rfm.recency_days(_transactions(spark, folder))


def rfm_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: recency, frequency and signed monetary value."""
    return rfm.rfm_table(_transactions(spark, folder))


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction's start-time text with the UTC instant it denotes."""
    raw = _transactions(spark, folder)
    return raw.select("TransactionId", "TransactionStartTime",
                      parse_start_time(F.col("TransactionStartTime")).alias("start_time"))


def time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Hour, day of month and month of every transaction's start time, in UTC."""
    raw = _transactions(spark, folder)
    parsed = raw.select("TransactionId", parse_start_time(F.col("TransactionStartTime")).alias("start_time"))
    parts = utc_time_parts(F.col("start_time"))
    return parsed.select("TransactionId", *[c.alias(n) for n, c in parts.items()])


def ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed typed and written as the transaction table, read back."""
    return tx_source.ingest_transactions(spark, _transactions(spark, folder), new_folder(spark, "transactions"))


def amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: sum, mean, sample deviation, minimum and maximum of amounts."""
    return features.amount_stats(_transactions(spark, folder))


def time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: mean and deviation of the hour, mean day and mean month."""
    return features.time_stats(_transactions(spark, folder))


def modal_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: most frequent category and channel, or 'Unknown'."""
    return features.modal_categories(_transactions(spark, folder))


def _saved_vocabulary(spark: SparkSession, modes: DataFrame) -> CountVectorizerModel:
    """Fit the indicator vocabulary, save it as a feature-model stage, and use the saved copy."""
    path = new_folder(spark, "feature-vocabulary")
    vocabulary.fit_vocabulary(modes).write().save(path)
    return CountVectorizerModel.load(path)


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator columns the feature table gets, in position order."""
    return vocabulary.vocabulary_frame(_saved_vocabulary(spark, features.modal_categories(_transactions(spark, folder))), spark)


def one_hot_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and vocabulary column: the 0/1 indicator, in long form."""
    modes = features.modal_categories(_transactions(spark, folder))
    return vocabulary.one_hot_long(modes, _saved_vocabulary(spark, modes))


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """The per-customer feature table used for training and scoring; its vocabulary is saved alongside."""
    table = features.customer_features(_transactions(spark, folder))
    _saved_vocabulary(spark, table.select(*features.MODE_COLUMNS))
    return table


def customer_rfm_features(spark: SparkSession, folder: str) -> DataFrame:
    """RFM values and behavioural features of every customer in one table."""
    return features.customer_rfm_features(_transactions(spark, folder))


def rfm_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Monetary, frequency and recency scaled to [0, 1] over all customers."""
    return segments.rfm_scaled(cut_lineage(rfm.rfm_table(_transactions(spark, folder))))


def _fixed_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.assign_segments(segments.scale_rfm(rfm.rfm_table(_transactions(spark, folder))))


def assign_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: the nearest fixed segment centre and the squared distance to it."""
    return _fixed_segments(spark, folder).select("CustomerId", "Cluster", "distance_sq")


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per fixed-centre segment: size and unscaled mean RFM values."""
    return segments.cluster_profile(_fixed_segments(spark, folder))


def cluster_risk_score(spark: SparkSession, folder: str) -> DataFrame:
    """Per fixed-centre segment: risk score from unscaled means."""
    return segments.cluster_risk_score(segments.cluster_profile(_fixed_segments(spark, folder)))


def riskiest_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed-centre segment with the highest risk score."""
    profile = segments.cluster_profile(_fixed_segments(spark, folder))
    return segments.riskiest_cluster(segments.cluster_risk_score(profile))


def high_risk_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: fixed-centre segment and 1 when it is the riskiest."""
    return segments.flag_riskiest(_fixed_segments(spark, folder)).select("CustomerId", "Cluster", "is_high_risk")


def kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: k-means segment (best of 10 starts) and its centre."""
    customers = cut_lineage(rfm.rfm_table(_transactions(spark, folder)))
    return segments.kmeans_segments(segments.scale_rfm(customers)).select(
        "CustomerId", "Cluster", "centre_monetary", "centre_frequency", "centre_recency")


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: customers by their segment of the month before and of this month."""
    return migration.segment_migration(cut_lineage(migration.monthly_rfm(_transactions(spark, folder))))


def proxy_target(spark: SparkSession, folder: str, ref: rfm.ReferenceDate = None, clusters: int = 3,
                 seed: int = 42) -> DataFrame:
    """Per customer: RFM values, k-means segment and the proxy high-risk label."""
    customers = cut_lineage(rfm.rfm_table(_transactions(spark, folder), ref))
    members = segments.kmeans_segments(segments.scale_rfm(customers), k=clusters, seed=seed)
    return segments.flag_riskiest(members).select(
        "CustomerId", "Monetary", "Frequency", "Recency", "Cluster", "is_high_risk")


def proxy_recalibration(spark: SparkSession, folder: str, ref: rfm.ReferenceDate = None, seed: int = 42) -> DataFrame:
    """Per cluster count from 2 to 6: how well the proxy label agrees with observed loan defaults."""
    customers = cut_lineage(rfm.rfm_table(_transactions(spark, folder), ref))
    return backtest.compare_cluster_counts(customers, read_table(spark, folder, "loan_outcomes"), seed=seed)


def proxy_backtest(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Per month from ``as_of`` on (default: the middle month with outcomes): earlier labels and scores against its defaults."""
    outcomes = read_table(spark, folder, "loan_outcomes")
    return backtest.backtest(_transactions(spark, folder), outcomes, as_of or backtest.middle_period(outcomes))


def proxy_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Per modal category and channel: how often the fixed-centre label misjudges borrowers."""
    labelled = training_data.labelled_with_default_centres(_transactions(spark, folder))
    return loan_outcomes.proxy_bias(labelled, read_table(spark, folder, "loan_outcomes"))


def score_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and credit score: borrowers accepted from that score on, their defaults, and good borrowers rejected."""
    return loan_outcomes.score_cutoffs(read_table(spark, folder, "scored_holdout"), read_table(spark, folder, "loan_outcomes"))


def default_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per borrower and settled month: behaviour before the month, and whether the borrower defaulted in it."""
    return loan_outcomes.default_training_table(_transactions(spark, folder), read_table(spark, folder, "loan_outcomes"))


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and predicted probability: the rate of observed defaults that it stands for."""
    return loan_outcomes.score_calibration(read_table(spark, folder, "scored_holdout"), read_table(spark, folder, "loan_outcomes"))


def features_join_target(spark: SparkSession, folder: str) -> DataFrame:
    """Customer features beside the fixed-centre high-risk label."""
    labelled = training_data.labelled_with_default_centres(_transactions(spark, folder))
    return training_data.features_join_target(labelled)


def model_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per labelled customer: feature array and label for model fitting."""
    labelled = training_data.labelled_with_default_centres(_transactions(spark, folder))
    return training_data.model_matrix(labelled)


def training_table(spark: SparkSession, folder: str, ref: rfm.ReferenceDate = None, clusters: int = 3,
                   seed: int = 42) -> DataFrame:
    """The modelling table: feature arrays with the k-means proxy label."""
    labelled = training_data.labelled_with_kmeans(_transactions(spark, folder), ref, clusters, seed)
    model = _saved_vocabulary(spark, labelled.select(*features.MODE_COLUMNS))
    return training_data.training_table(labelled, model, keep_key=True)


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: true and false positives and negatives of hold-out predictions."""
    return metrics.confusion_counts(read_table(spark, folder, "scored_holdout"))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: accuracy, precision, recall and F1 of hold-out predictions."""
    return metrics.classification_metrics(metrics.confusion_counts(read_table(spark, folder, "scored_holdout")))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: exact hold-out ROC AUC."""
    return metrics.roc_auc(read_table(spark, folder, "scored_holdout"))


def roc_auc_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: hold-out ROC AUC from per-bucket counts only."""
    return metrics.roc_auc_approx(read_table(spark, folder, "scored_holdout"))


def credit_score(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored hold-out row with its credit score."""
    scored = read_table(spark, folder, "scored_holdout")
    return scored.select("run_id", "CustomerId", "probability", score_of(F.col("probability")).alias("credit_score"))


def champion(spark: SparkSession, folder: str) -> DataFrame:
    """Per training session: the champion family run."""
    return runs.champion(read_table(spark, folder, "model_runs"))


def latest_champion(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered name: the latest version and where its model is stored."""
    return runs.latest_champion(read_table(spark, folder, "model_runs"))


def champion_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered version: its session's champion run and AUC."""
    return runs.champion_history(read_table(spark, folder, "model_runs"))


def cv_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and complete candidate: mean, deviation and rank of fold AUCs."""
    return runs.cv_results(read_table(spark, folder, "cv_scores"))


def best_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: the candidate with the best mean fold AUC."""
    return runs.best_candidate(read_table(spark, folder, "cv_scores"))


def metrics_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: logged AUC and F1 beside the values recomputed from scored rows."""
    return runs.metrics_audit(read_table(spark, folder, "model_runs"), read_table(spark, folder, "scored_holdout"))


def run_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: recomputed hold-out metrics and rank within its session."""
    return runs.run_leaderboard(read_table(spark, folder, "model_runs"), read_table(spark, folder, "scored_holdout"))


def run_table(spark: SparkSession, folder: str) -> DataFrame:
    """The logged runs merged into a run table keyed by run id."""
    return run_store.merge_runs(spark, read_table(spark, folder, "model_runs"), new_folder(spark, "run-table"))


def _matrix_vectors(spark: SparkSession, folder: str) -> DataFrame:
    labelled = training_data.labelled_with_default_centres(_transactions(spark, folder))
    return training_data.feature_vectors(labelled, training_data.fit_vocabulary(labelled))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: train or test part of the stratified 80/20 split."""
    return splits.stratified_split(_matrix_vectors(spark, folder)).select("CustomerId", "label", "part")


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per part and class of the stratified split."""
    return splits.split_sizes(splits.stratified_split(_matrix_vectors(spark, folder)))


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Per training customer: one of three stratified folds."""
    split = splits.stratified_split(_matrix_vectors(spark, folder))
    return splits.stratified_folds(split).select("CustomerId", "label", "fold")


def _fit_all(spark: SparkSession, folder: str, candidate: models.Candidate) -> DataFrame:
    vectors = cut_lineage(_matrix_vectors(spark, folder)).persist()
    model = models.fit(candidate, vectors)
    return models.probabilities(model, vectors, ["CustomerId"])


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: probability from L2 logistic regression with C = 1."""
    return _fit_all(spark, folder, models.Candidate("LogisticRegression", 2, {"C": 1}))


def score_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: what each feature adds to the logistic risk score of the average customer."""
    vectors = cut_lineage(_matrix_vectors(spark, folder))
    return explanations.explain_scores(vectors, models.fit(models.Candidate("LogisticRegression", 2, {"C": 1}), vectors))


def fit_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: probability from a 100-tree forest of unlimited depth."""
    return _fit_all(spark, folder, models.Candidate("RandomForest", 5, {"max_depth": None, "n_estimators": 100}))


def fit_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: probability from 100 boosted rounds of depth 5 at rate 0.1."""
    return _fit_all(spark, folder, models.Candidate(
        "XGBoost", 7, {"learning_rate": 0.1, "max_depth": 5, "n_estimators": 100}))


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 3-fold validation AUC of all 18 grid candidates; refits each family's best."""
    train = cut_lineage(splits.stratified_folds(splits.stratified_split(_matrix_vectors(spark, folder)))).persist()
    return models.grid_search(train)[0]


def model_store(spark: SparkSession, folder: str) -> str:
    """The model store of one input folder, where later sessions find it again."""
    digest = hashlib.md5(table_path(folder, "transactions").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/registered-models/{digest}"


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and register the three families; one row per family."""
    result = leaderboard.train_and_register(spark, _transactions(spark, folder), model_store(spark, folder))
    return result.leaderboard


def default_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Train the three families on observed loan defaults and test them on the defaults of later months."""
    return leaderboard.train_on_defaults(spark, default_training_table(spark, folder), model_store(spark, folder))


def train_from_csv(spark: SparkSession, files: str, store: str, ref: rfm.ReferenceDate = None, clusters: int = 3,
                   seed: int = 42) -> DataFrame:
    """Train on transaction CSV files and register the champion in the model store at ``store``; one row per family."""
    result = leaderboard.train_and_register(spark, tx_source.read_transactions_csv(spark, files), store, ref=ref,
                                            clusters=clusters, seed=seed)
    sizes = [F.lit(n).cast("bigint").alias(name) for name, n in (("n_train", result.n_train), ("n_test", result.n_test))]
    return result.leaderboard.select("family", "params", *sizes, "accuracy", "precision", "recall", "f1", "roc_auc", "is_champion")


def _champion(spark: SparkSession, folder: str):
    return leaderboard.ensure_champion(spark, _transactions(spark, folder), model_store(spark, folder))


def predict_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Per test customer: the champion's probability and predicted class."""
    model, row = _champion(spark, folder)
    table = run_store.read_run_table(spark, leaderboard.store_paths(model_store(spark, folder))["runs"])
    session = table.where(F.col("run_id") == row.run_id).first().session_id
    split_path = f"{leaderboard.store_paths(model_store(spark, folder))['splits']}/{session}"
    test = spark.read.parquet(split_path).where(F.col("part") == "test").select("CustomerId")
    customers = features.customer_features(_transactions(spark, folder)).join(test, "CustomerId", "left_semi")
    scored = scoring.score_feature_table(model, customers)
    return scored.select("CustomerId", F.col("risk_probability").alias("probability"),
                         (F.col("risk_probability") > 0.5).cast("int").alias("predicted"))


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: the champion's probability before saving and after loading."""
    model, row = _champion(spark, folder)
    path = new_folder(spark, "model-roundtrip")
    model.write().save(path)
    store = leaderboard.store_paths(model_store(spark, folder))["runs"]
    record = run_store.read_run_table(spark, store).where(F.col("run_id") == row.run_id).select(
        F.md5(F.concat(F.col("run_id"), F.lit(path))).alias("run_id"),
        *[F.lit(path).alias(c) if c == "model_path" else F.lit(None).cast(t).alias(c)
          if c in ("registered_name", "registered_version") else F.col(c)
          for c, t in [(f.name, f.dataType) for f in run_store.MODEL_RUN_SCHEMA.fields] if c != "run_id"])
    run_store.merge_runs(spark, record, store)
    saved_path = run_store.read_run_table(spark, store).where(F.col("model_path") == path).first().model_path
    loaded = PipelineModel.load(saved_path)
    customers = features.customer_features(_transactions(spark, folder))
    probability = scoring.probability_column()
    saved = model.transform(customers).select(*customers.columns, probability.alias("probability_saved"))
    return loaded.transform(saved).select("CustomerId", "probability_saved", probability.alias("probability_loaded"))


def score_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: the champion's risk probability and credit score."""
    model, _ = _champion(spark, folder)
    return scoring.score_feature_table(model, features.customer_features(_transactions(spark, folder)))


def _feature_list(spark: SparkSession, folder: str) -> PipelineModel:
    """A pipeline carrying only the vocabulary fitted on the folder's transactions."""
    modes = features.modal_categories(_transactions(spark, folder))
    return PipelineModel(stages=[vocabulary.fit_vocabulary(modes)])


def parse_feature_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid scoring requests with every feature typed."""
    return scoring.parse_feature_records(read_table(spark, folder, "feature_requests"), _feature_list(spark, folder))


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring requests that cannot be scored, with the failed check."""
    return scoring.rejected_records(read_table(spark, folder, "feature_requests"), _feature_list(spark, folder))


def score_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct request scored by the champion, or its rejection reason."""
    model, _ = _champion(spark, folder)
    scored = scoring.score_requests(read_table(spark, folder, "feature_requests"), model)
    path = new_folder(spark, "scored-requests")
    scored.write.parquet(path)
    return spark.read.parquet(path)


def _stream_glob(folder: str, name: str) -> str:
    """A glob naming one table's file (or folder of files) for a file stream source."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def rfm_stream(spark: SparkSession, folder: str, stream_dir: str | None = None) -> DataFrame:
    """Run the RFM stream over the transaction files until all have arrived; return the current table.

    ``stream_dir`` holds sink and checkpoint. A run with the folder of an earlier
    one goes on where that stopped; by default each run starts anew.
    """
    base = stream_dir or new_folder(spark, "rfm-stream")
    query = rfm_streaming.start_rfm_stream(spark, _stream_glob(folder, "transactions"), f"{base}/sink",
                                           f"{base}/checkpoint")
    query.awaitTermination()
    return rfm_streaming.current_rfm(spark, f"{base}/sink")


def score_stream(spark: SparkSession, folder: str, stream_dir: str | None = None) -> DataFrame:
    """Score the request files as a stream with the registered champion; return the sink's rows.

    ``stream_dir`` is used as in ``rfm_stream``.
    """
    model, _ = _champion(spark, folder)
    base = stream_dir or new_folder(spark, "score-stream")
    query = score_streaming.start_score_stream(spark, model, _stream_glob(folder, "feature_requests"),
                                               f"{base}/sink", f"{base}/checkpoint")
    query.awaitTermination()
    return score_streaming.read_scored(spark, f"{base}/sink")


def woe_iv(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of evidence and information value of every feature against the k-means proxy label."""
    labelled = cut_lineage(training_data.labelled_with_kmeans(_transactions(spark, folder)))
    return binning.woe_iv(labelled)


def scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Points per feature bin from a scorecard fitted to the boosted model's log-odds."""
    labelled = cut_lineage(training_data.labelled_with_kmeans(_transactions(spark, folder)))
    boosted = cut_lineage(scorecards.boosted_probabilities(labelled))
    return scorecards.scorecard(labelled, boosted)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly PSI of every scoring feature in valid requests against the first month."""
    records = read_table(spark, folder, "feature_requests")
    checked = scoring.parse_requests(records, _feature_list(spark, folder), keep=("received_at",))
    valid = cut_lineage(checked.where(F.col("error").isNull()))
    return drift.feature_drift(valid, list(features.NUMERIC_FEATURES))
