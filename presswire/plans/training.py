"""Training, evaluation and model jobs for the section classifier.

The corpus is the current copy of each article with section, headline and
body present; its text is the headline immediately followed by the body.
Training rows are those published in the training range (English only unless
stated), labelled by the dictionary built over them; evaluation rows are the
later range, limited to sections the dictionary knows.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.functions.language import is_english
from presswire.functions.records import decode_record
from presswire.functions.text import clean_frame
from presswire.ml import classifiers as C
from presswire.ml import reviews
from presswire.ml.daily_bayes import daily_statistics, model_of
from presswire.ml.folds import stratified_folds as assign_folds
from presswire.ml.storage import load_for_scoring, load_model, save_model
from presswire.ml.tuning import cross_validate, evaluate, summarize
from presswire.operators import articles as A
from presswire.operators import features as FE
from presswire.operators import labels as L
from presswire.operators.articles import ranges_overlap
from presswire.operators.common import bounded_broadcast, in_days, safe_ratio
from presswire.operators.messages import dedupe_messages, distinct_messages
from presswire.operators.predictions import dedupe_prediction_log, is_correct, weighted_metrics
from presswire.plans.corpus import (TEST_RANGE, TRAIN_RANGE, clean, complete_articles, current_articles, english_articles, in_range,
                                    lexicon, lexicon_entries, utc)
from presswire.session import run_dir, shared_dir
from presswire.sources.tables import read_table

FOLD_SEED = 7
# Days of collected messages that train; later ones test.
COLLECTED_RANGE = ("2018-11-04", "2018-12-05")


def _cleaned_articles(spark: SparkSession, folder: str, english: bool, train_range, test_range) -> DataFrame:
    """Cleaned complete articles of both ranges in one pass, tagged 'train' or 'test'; without a ``test_range`` only the first."""
    part = F.when(in_days(F.col("published_at"), *train_range), F.lit("train"))
    if test_range:
        part = part.when(in_days(F.col("published_at"), *test_range), F.lit("test"))
    arts = complete_articles(spark, folder).withColumn("part", part).where(F.col("part").isNotNull())
    if english:
        arts = arts.where(is_english(F.col("text")))
    return clean(arts, lexicon_entries(spark, folder)).select(
        "article_id", "section", "published_at", "cleaned_text", "words", "part")


def training_corpus(spark: SparkSession, folder: str, english: bool = True,
                    train_range=TRAIN_RANGE) -> tuple[DataFrame, DataFrame]:
    """(corpus, dictionary): cleaned training rows with labels, and the label dictionary.

    Both are persisted, since fitting and tuning read the corpus many times;
    ``training_data`` releases them when a job is done.
    """
    with training_data(spark, folder, english, train_range, test_range=None, keep=True) as data:
        return data.corpus, data.dictionary


@dataclass
class TrainingData:
    corpus: DataFrame
    dictionary: DataFrame
    test: DataFrame
    cached: list


@contextmanager
def training_data(spark: SparkSession, folder: str, english: bool = True, train_range=TRAIN_RANGE,
                  test_range=TEST_RANGE, keep: bool = False, codes: DataFrame | None = None):
    """Training corpus, dictionary and labelled evaluation rows for the length of a job.

    Articles are read, deduplicated, language-checked and cleaned once for
    both ranges and materialized in the shared checkpoint folder.  That cuts
    the lineage: every later plan (each fit and fold runs many) starts from
    the checkpoint instead of repeating the pages, the language check and the
    cleaning expressions.  The corpus is also cached while the job runs and
    released on exit (with ``keep`` it stays cached for the caller).  Labels
    come from ``codes`` if given, else from a dictionary built over the corpus.
    Jobs that evaluate nothing on later articles pass no ``test_range``, which
    saves the cleaning of these; ``test`` is then empty.
    """
    if test_range and ranges_overlap(train_range, test_range):
        raise ValueError(f"training range {train_range} overlaps evaluation range {test_range}")
    cleaned = materialize(_cleaned_articles(spark, folder, english, train_range, test_range))
    dictionary = materialize(L.build_section_labels(cleaned.where(F.col("part") == "train")) if codes is None else codes)
    codes = bounded_broadcast(dictionary.select("section", "label"))
    corpus = cleaned.where(F.col("part") == "train").join(codes, "section").drop("part").persist()
    test = cleaned.where(F.col("part") == "test").join(codes, "section").drop("part")
    data = TrainingData(corpus, dictionary, test, [corpus])
    try:
        yield data
    finally:
        if not keep:
            for df in data.cached:
                df.unpersist()


def materialize(df: DataFrame) -> DataFrame:
    """Write a job's result to the shared checkpoint folder and return it from there.

    The result no longer depends on caches the job releases, and its lineage
    is cut, so losing an executor later does not recompute the job.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def evaluation_rows(spark: SparkSession, folder: str, dictionary: DataFrame, english: bool = True,
                    test_range=TEST_RANGE) -> DataFrame:
    """Cleaned later articles of sections the dictionary knows, with their labels."""
    arts = in_range(complete_articles(spark, folder), test_range)
    if english:
        arts = arts.where(is_english(F.col("text")))
    labelled = arts.join(bounded_broadcast(dictionary.select("section", "label")), "section")
    return clean(labelled, lexicon_entries(spark, folder)).select("article_id", "section", "cleaned_text", "label")


def evaluate_on_later_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Train naive Bayes on earlier English articles; accuracy on later articles per section."""
    with training_data(spark, folder) as data:
        trained = C.fit_classifier(data.corpus, "naive_bayes", 1000)
        preds = trained.predict(data.test, keep=["article_id", "section", "label"])
        per_section = preds.groupBy("section", "label").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(is_correct()).alias("correct"))
        return materialize(per_section.withColumn("accuracy", F.col("correct") / F.col("n")))


def prepare_training_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """English training articles: id, cleaned text and label."""
    with training_data(spark, folder, test_range=None) as data:
        return materialize(data.corpus.select("article_id", "cleaned_text", "label"))


def _fit_and_predict(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    with training_data(spark, folder) as data:
        trained = C.fit_classifier(data.corpus, kind, 1000)
        return materialize(trained.predict(data.test, keep=["article_id", "label"]))


def train_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial logistic regression (L2 0.1, 10 iterations); predictions for later articles."""
    return _fit_and_predict(spark, folder, "logistic_regression")


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded random forest (3 trees, depth 5); predictions for later articles."""
    return _fit_and_predict(spark, folder, "random_forest")


def train_linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """One-versus-rest linear SVM (reg_param 0.1); predictions for later articles."""
    return _fit_and_predict(spark, folder, "linear_svm").select("article_id", "label", "prediction")


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """All four classifiers fitted on one training set and compared on one holdout."""
    with training_data(spark, folder) as data:
        # The texts are hashed once for all four.
        train = C.stable_order(C.hash_texts(data.corpus, [1000], ["article_id", "label"])).persist()
        test = C.hash_texts(data.test, [1000], ["label"]).persist()
        frames = []
        for kind in C.KINDS:
            trained = C.fit_hashed(train, kind, 1000)
            frames.append(trained.predict(test, keep=["label"], hashed=True).select(F.lit(kind).alias("model"), "label", "prediction"))
        preds = frames[0]
        for f in frames[1:]:
            preds = preds.unionByName(f)
        m = weighted_metrics(preds).collect()
        train.unpersist()
        test.unpersist()
    schema = ("model string, n_test bigint, accuracy double, weighted_precision double, weighted_recall double, "
              "weighted_f1 double")
    return spark.createDataFrame([tuple(r) for r in m], schema)


def holdout_evaluation(spark: SparkSession, folder: str, seed: int = 12345) -> DataFrame:
    """Naive Bayes fitted on the 90% part of the training corpus, scored on the 10% holdout."""
    with training_data(spark, folder, test_range=None) as data:
        split = A.random_split(data.corpus, (0.9, 0.1), seed)
        train = split.where(F.col("part") == "train")
        test = split.where(F.col("part") == "test")
        trained = C.fit_classifier(train, "naive_bayes", 1000)
        m = evaluate(trained, test)
        row = (train.count(), test.count(), m["accuracy"], m["weighted_f1"])
    schema = "n_train bigint, n_test bigint, accuracy double, weighted_f1 double"
    return spark.createDataFrame([row], schema)


def stratified_folds(spark: SparkSession, folder: str, seed: int = FOLD_SEED) -> DataFrame:
    """Three folds per label over the training-range articles (no language filter)."""
    arts = in_range(current_articles(spark, folder).where(F.col("section").isNotNull()), TRAIN_RANGE)
    dictionary = L.build_section_labels(arts)
    labelled = arts.join(bounded_broadcast(dictionary.select("section", "label")), "section")
    return assign_folds(labelled.select("article_id", "label"), 3, seed).select("article_id", "label", "fold")


NB_GRID = [{"num_features": n} for n in (10, 100, 1000)]
RF_GRID = NB_GRID
LR_GRID = [{"num_features": n, "reg_param": r} for n in (10, 100, 1000) for r in (0.1, 0.01)]


def tune_classifier(spark: SparkSession, folder: str, seed: int = FOLD_SEED) -> DataFrame:
    """Naive Bayes cross-validated over the feature width: weighted F1 of every setting on every fold."""
    with training_data(spark, folder, test_range=None) as data:
        folded = assign_folds(data.corpus, 3, seed)
        results = cross_validate(folded, "naive_bayes", NB_GRID)
    schema = "num_features int, fold int, n_train bigint, n_test bigint, f1 double"
    return spark.createDataFrame([(r["num_features"], r["fold"], r["n_train"], r["n_test"], float(r["f1"] or 0.0))
                                  for r in results], schema)


def train_job(spark: SparkSession, folder: str, kind: str, grid: list[dict], model_path: str | None = None,
              seed: int = FOLD_SEED) -> tuple[DataFrame, str]:
    """Tune ``kind`` over ``grid`` by 3-fold weighted F1, refit the best setting on all rows and save it.

    Returns the grid report and the model directory, which also holds the
    label dictionary and cleaning settings.
    """
    with training_data(spark, folder, test_range=None) as data:
        corpus, dictionary = data.corpus, data.dictionary
        folded = assign_folds(corpus, 3, seed)
        results = cross_validate(folded, kind, grid)
        keys = [k for k in grid[0]]
        report = summarize(results, keys, tie_break=lambda r: (r["num_features"], -r.get("reg_param", 0.0)))
        best = next(r for r in report if r["chosen"])
        params = {k: best[k] for k in keys if k != "num_features"}
        trained = C.fit_classifier(corpus, kind, best["num_features"], params)
        path = model_path or f"{run_dir(spark, 'models')}/{kind}"
        save_model(trained, path, dictionary, lexicon(spark, folder),
                   {"train_range": list(TRAIN_RANGE), "fold_seed": seed})
    if "reg_param" in keys:
        schema = "num_features int, reg_param double, mean_f1 double, chosen boolean"
        data = [(r["num_features"], float(r["reg_param"]), float(r["mean_f1"]), r["chosen"]) for r in report]
    else:
        schema = "num_features int, mean_f1 double, chosen boolean"
        data = [(r["num_features"], float(r["mean_f1"]), r["chosen"]) for r in report]
    return spark.createDataFrame(data, schema), path


def train_logistic_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tune and save a multinomial logistic regression over width and L2 strength."""
    return train_job(spark, folder, "logistic_regression", LR_GRID)[0]


def train_naive_bayes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tune and save multinomial naive Bayes over the feature width."""
    return train_job(spark, folder, "naive_bayes", NB_GRID)[0]


def train_random_forest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tune and save a seeded random forest over the feature width."""
    return train_job(spark, folder, "random_forest", RF_GRID)[0]


def train_linear_svm_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tune and save a one-versus-rest linear SVM over width and regularization."""
    return train_job(spark, folder, "linear_svm", LR_GRID)[0]


def _tfidf_training(spark: SparkSession, folder: str):
    """No-language-filter training rows with width-1000 counts and training idf (long form).

    The corpus and counts are read several times, so they are materialized
    in the shared checkpoint folder rather than recomputed.
    """
    arts = in_range(complete_articles(spark, folder), TRAIN_RANGE)
    dictionary = L.build_section_labels(arts)
    labelled = arts.join(bounded_broadcast(dictionary.select("section", "label")), "section")
    corpus = materialize(clean(labelled, lexicon_entries(spark, folder)).select("article_id", "words", "label"))
    counts = materialize(FE.hashed_term_frequency(corpus, 1000))
    idf = FE.idf_weights(spark, counts, corpus.count(), 1000)
    return corpus, dictionary, counts, idf


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and idf of every bucket over the training-range corpus."""
    return _tfidf_training(spark, folder)[3]


def naive_bayes_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on TF-IDF: log priors and bucket log likelihoods.

    The closed form as aggregations: class sizes, and per-class bucket weight
    sums from the long TF-IDF table, completed to every (class, bucket).
    """
    corpus, _, counts, idf = _tfidf_training(spark, folder)
    weights = FE.tf_idf(counts, idf).join(corpus.select("article_id", "label"), "article_id")
    n_rows = corpus.count()
    class_sizes = corpus.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    k = class_sizes.count()
    sums = weights.groupBy("label", "bucket").agg(F.sum("weight").alias("s_cj"))
    totals = weights.groupBy("label").agg(F.sum("weight").alias("s_c"))
    # Every class gets every bucket: the per-class row is widened in place, with no join.
    grid = class_sizes.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(999))))
    full = grid.join(sums, ["label", "bucket"], "left").join(totals, "label", "left")
    return full.select(
        "label", F.col("bucket").cast("int").alias("bucket"),
        F.log((F.col("n_c") + 1.0) / F.lit(float(n_rows + k))).alias("log_prior"),
        F.log((F.coalesce("s_cj", F.lit(0.0)) + 1.0) / (F.coalesce("s_c", F.lit(0.0)) + 1000.0))
        .alias("log_likelihood"))


def naive_bayes_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes (no language filter) predictions with class probabilities for later articles."""
    with training_data(spark, folder, english=False) as data:
        trained = C.fit_classifier(data.corpus, "naive_bayes", 1000)
        return materialize(trained.predict(data.test, keep=["article_id", "label"]))


def model_round_trip(spark: SparkSession, folder: str, kind: str = "naive_bayes") -> DataFrame:
    """Save a fitted classifier with its dictionary, load it in a new session and compare predictions."""
    with training_data(spark, folder, english=False) as data:
        trained = C.fit_classifier(data.corpus, kind, 1000)
        path = f"{run_dir(spark, 'round-trip')}/{kind}"
        save_model(trained, path, data.dictionary, lexicon(spark, folder))
        test = data.test
        saved = trained.predict(test, keep=["article_id"]).select(
            "article_id", F.col("prediction").alias("prediction_saved"))
        loaded_model, _, _ = load_model(spark.newSession(), path)
        loaded = loaded_model.predict(test, keep=["article_id"]).select(
            "article_id", F.col("prediction").alias("prediction_loaded"))
        return materialize(saved.join(loaded, "article_id", "full"))



def fit_and_save(spark: SparkSession, folder: str, kind: str = "naive_bayes", num_features: int = 1000,
                 path: str | None = None, codes: DataFrame | None = None) -> str:
    """Fit one classifier with the default settings on the training corpus and save it; returns the path."""
    with training_data(spark, folder, test_range=None, codes=codes) as data:
        trained = C.fit_classifier(data.corpus, kind, num_features)
        target = path or f"{run_dir(spark, 'models')}/{kind}"
        save_model(trained, target, data.dictionary, lexicon(spark, folder), {"train_range": list(TRAIN_RANGE)})
    return target


WEEKS_FROM, WEEKS_TO, TRAIN_DAYS = dt.date(2018, 11, 4), dt.date(2018, 12, 31), 32


def weekly_retraining_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Week by week, the accuracy of the first model and of one retrained on the 32 days before the week.

    The texts are cleaned and hashed once.  Each retrained model is a sum of
    daily statistics.
    """
    start = WEEKS_FROM - dt.timedelta(days=TRAIN_DAYS)
    arts = in_range(complete_articles(spark, folder), (str(start), str(WEEKS_TO)))
    cleaned = clean(arts.where(is_english(F.col("text"))), lexicon_entries(spark, folder))
    rows = materialize(C.hash_texts(cleaned.withColumn("day", F.to_date("published_at")), [1000], ["day", "section"]))
    known = daily_statistics(rows, 1000)
    fixed = model_of(known, start, WEEKS_FROM)
    out = []
    for week in range((WEEKS_TO - WEEKS_FROM).days // 7 + 1):
        first = WEEKS_FROM + dt.timedelta(days=7 * week)
        retrained = model_of(known, first - dt.timedelta(days=TRAIN_DAYS), first)
        test = rows.where((F.col("day") >= first) & (F.col("day") < first + dt.timedelta(days=7)))
        n_test = test.count()
        if n_test:
            (unseen_fixed, right_fixed), (unseen_new, right_new) = (_tested(test, model, sections) for model, sections, _ in (fixed, retrained))
            out.append((first, retrained[2], n_test, unseen_fixed, unseen_new, right_fixed / n_test if fixed[2] else None,
                        right_new / n_test if retrained[2] else None))
    return spark.createDataFrame(out, "week_start date, n_train bigint, n_test bigint, unseen_fixed bigint, unseen_retrained bigint, "
                                      "accuracy_fixed double, accuracy_retrained double")


def _tested(test: DataFrame, model, sections: list[str]) -> tuple[int, int]:
    """How many hashed articles are of a section that the model never saw, and how many it gets right."""
    if model is None:
        return test.count(), 0
    names = F.lit(sections)
    scored = model.transform(test.withColumnRenamed(C.tf_col(1000), "features"))
    row = scored.agg(F.count_if(~F.array_contains(names, F.col("section"))),
                     F.count_if(F.get(names, F.col("prediction").cast("int")) == F.col("section"))).first()
    return row[0], row[1]


def train_on_collected_messages(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train naive Bayes on messages collected from the topic; precision and recall per section on later ones.

    The model is saved with its label dictionary and cleaning settings.
    """
    utc(spark)
    codes = read_table(spark, folder, "section_codes").groupBy("label").agg(F.min("section").alias("section"))
    messages = dedupe_messages(read_table(spark, folder, "news_messages")).withColumn("_d", decode_record(F.col("value")))
    known = messages.where(F.col("_d.error").isNull()).select("partition", "offset", "timestamp", "_d.label", "_d.text") \
        .join(bounded_broadcast(codes), "label").where(is_english(F.col("text"))) \
        .withColumn("message", F.concat_ws(":", "partition", "offset"))
    part = (F.when(in_days(F.col("timestamp"), *COLLECTED_RANGE), "train").when(F.to_date("timestamp") > COLLECTED_RANGE[1], "test"))
    rows = materialize(clean(known.withColumn("part", part).where(F.col("part").isNotNull()), lexicon_entries(spark, folder), key="message")
                       .select("message", "label", "section", "part", "cleaned_text"))
    train, test = rows.where("part = 'train'"), rows.where("part = 'test'")
    sizes = rows.groupBy("label", "section").agg(F.count_if(F.col("part") == "train").alias("n_train"), F.count_if(F.col("part") == "test").alias("n_test"))
    if train.isEmpty():
        predicted = test.select("label", F.lit(None).cast("bigint").alias("prediction"))
    else:
        trained = C.fit_classifier(train, "naive_bayes", 1000, key="message")
        save_model(trained, model_path or f"{run_dir(spark, 'models')}/collected", codes, lexicon(spark, folder), {"train_range": list(COLLECTED_RANGE)})
        predicted = trained.predict(test, keep=["label"]).select("label", F.col("prediction").cast("bigint").alias("prediction"))
    given = predicted.groupBy(F.col("prediction").alias("label")).agg(F.count("*").alias("predicted"), F.count_if(F.col("label") == F.col("prediction")).alias("correct"))
    out = sizes.join(given, "label", "left").fillna(0, ["predicted", "correct"])
    return materialize(out.select("label", "section", "n_train", "n_test", "predicted", "correct",
                                  F.coalesce(safe_ratio(F.col("correct"), F.col("predicted")), F.lit(0.0)).alias("precision"),
                                  F.coalesce(safe_ratio(F.col("correct"), F.col("n_test")), F.lit(0.0)).alias("recall")))


def replay_with_new_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score logged messages again with another model, and count what each running model would gain and lose by the swap.

    Without ``model_path`` a naive Bayes model on the labels of ``section_codes``
    is trained first.
    """
    utc(spark)
    model = load_for_scoring(spark, model_path or fit_and_save(spark, folder, "naive_bayes", codes=read_table(spark, folder, "section_codes")))
    log = dedupe_prediction_log(read_table(spark, folder, "prediction_log")).where("label is not null and prediction is not null") \
        .select("model", "partition", "offset", is_correct().alias("old"), "label")
    decoded = distinct_messages(read_table(spark, folder, "news_messages")).withColumn("_d", decode_record(F.col("value"))) \
        .where(F.col("_d.error").isNull()).select("partition", "offset", F.col("_d.text").alias("text"))
    # A message that several models scored is scored again only once.
    texts = decoded.join(log.select("partition", "offset"), ["partition", "offset"], "left_semi")
    again = model.trained.predict(clean_frame(texts, "text", model.lexicon, ["partition", "offset"], model.stop_words), keep=["partition", "offset"])
    both = log.join(again, ["partition", "offset"]).withColumn("new", is_correct())
    return materialize(both.groupBy("model").agg(
        F.count("*").alias("n"), F.count_if("old").alias("old_correct"), F.count_if("new").alias("new_correct"),
        F.count_if(F.col("new") & ~F.col("old")).alias("gained"), F.count_if(F.col("old") & ~F.col("new")).alias("lost")))


def misfiled_articles(spark: SparkSession, folder: str) -> DataFrame:
    """For every English article the section that its words suit best, judged by all other articles, and by how much.

    Articles of any date count; those without a word after cleaning are left out.
    """
    cleaned = clean(english_articles(spark, folder), lexicon_entries(spark, folder)).where(F.size("words") > 0)
    return reviews.misfiled(materialize(C.hash_texts(cleaned, [1000], ["article_id", "section"])), 1000)


def explain_predictions(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The words that spoke most for each predicted section over the next best one, for the later articles.

    The model is the one of ``naive_bayes_predict``.
    """
    with training_data(spark, folder, english=False) as data:
        trained = C.fit_classifier(data.corpus, "naive_bayes", 1000)
        weights, classes = trained.model.stages[-2], trained.model.stages[-1]
        idf, theta = weights.idf.toArray(), classes.theta.toArray()
        cells = [(label, bucket, float(w)) for label, row in zip(trained.labels, theta * idf, strict=True) for bucket, w in enumerate(row)]
        table = spark.createDataFrame(cells, "label bigint, bucket int, weight double")
        # Probabilities of long texts round to 0, their logarithms don't.
        scores = vector_to_array("rawPrediction")
        ranked = F.array_sort(F.transform(scores, lambda s, i: F.struct((-s).alias("low"), i.alias("at"))))
        scored = trained.model.transform(data.test).withColumn("_ranked", ranked).where(F.size("_ranked") > 1)
        label = F.array(*[F.lit(float(x)) for x in trained.labels])
        predicted = scored.select("article_id", "words", label[F.col("_ranked")[0]["at"]].alias("prediction"), label[F.col("_ranked")[1]["at"]].alias("runner_up"))
        return materialize(reviews.telling_words(predicted, table, 1000, k))
