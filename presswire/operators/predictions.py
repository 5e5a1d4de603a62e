"""Quality and trend reports over logged predictions.

Every report starts from ``dedupe_prediction_log``: one row per (model,
partition, offset), the last write.  ``correct`` means a non-null label equal
to the prediction; ``scored`` means a non-null prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswire.operators.common import chunked_running, safe_ratio

LOG_COLUMNS = ["log_id", "model", "partition", "offset", "msg_time", "indexed_at", "label", "prediction",
               "probability"]
MESSAGE = ["partition", "offset"]


def dedupe_prediction_log(log: DataFrame) -> DataFrame:
    """Last write per (model, partition, offset) (latest indexed_at, then larger log_id), with n_writes."""
    key = ["model", "partition", "offset"]
    order = F.struct("indexed_at", "log_id")
    # Every column is an aggregate of its own, so those that a job doesn't use are never read.
    last = [F.max_by(c, order).alias(c) for c in LOG_COLUMNS if c not in key]
    return log.groupBy(*key).agg(*last, F.count(F.lit(1)).alias("n_writes")).select(*LOG_COLUMNS, "n_writes")


def is_correct(label: Column | None = None, prediction: Column | None = None) -> Column:
    """True when a non-null label equals a non-null prediction; never null."""
    label = F.col("label") if label is None else label
    prediction = F.col("prediction") if prediction is None else prediction
    return F.coalesce(label.isNotNull() & prediction.isNotNull() & (label.cast("double") == prediction), F.lit(False))


def score(label: Column | None = None, prediction: Column | None = None) -> Column:
    """1.0 when prediction equals label, 0.0 when both are set and differ, else null."""
    label = F.col("label") if label is None else label
    prediction = F.col("prediction") if prediction is None else prediction
    return F.when(label.isNull() | prediction.isNull(), F.lit(None).cast("double")) \
        .when(label.cast("double") == prediction, F.lit(1.0)).otherwise(F.lit(0.0))


def flag_correct(preds: DataFrame) -> DataFrame:
    return preds.withColumn("score", score())


def filter_correct(preds: DataFrame) -> DataFrame:
    return preds.where(is_correct())


def count_measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("received"),
            F.count("prediction").alias("scored"),
            F.count_if(is_correct()).alias("correct")]


def with_ratios(df: DataFrame, received: bool = True) -> DataFrame:
    out = df.withColumn("accuracy", safe_ratio(F.col("correct"), F.col("scored")))
    if received:
        out = out.withColumn("accuracy_received", safe_ratio(F.col("correct"), F.col("received")))
    return out


def accuracy_by_model(preds: DataFrame) -> DataFrame:
    """Accuracy over scored messages, and the ratio over all received messages."""
    return with_ratios(preds.groupBy("model").agg(*count_measures()))


def scored_rows(preds: DataFrame) -> DataFrame:
    return preds.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())


def confusion_matrix(preds: DataFrame, by: tuple[str, ...] = ("model",)) -> DataFrame:
    """Counts per (group, true label, predicted label) that occur."""
    return scored_rows(preds).groupBy(*by, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def classification_report(preds: DataFrame, by: tuple[str, ...] = ("model",)) -> DataFrame:
    """Precision, recall and F1 per group and class, from the confusion counts.

    A class is any value seen as a label or a prediction of the group; a
    ratio with a zero denominator is 0.
    """
    cells = confusion_matrix(preds, by)
    as_true = cells.groupBy(*by, F.col("label").cast("double").alias("cls")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))).alias("tp"))
    as_pred = cells.groupBy(*by, F.col("prediction").alias("cls")).agg(F.sum("n").alias("predicted"))
    joined = as_true.join(as_pred, [*by, "cls"], "full")
    support = F.coalesce(F.col("support"), F.lit(0)).cast("bigint")
    predicted = F.coalesce(F.col("predicted"), F.lit(0)).cast("bigint")
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("bigint")
    out = joined.select(*by, F.col("cls").cast("bigint").alias("label"), support.alias("support"),
                        predicted.alias("predicted"), tp.alias("tp"))
    precision = F.coalesce(safe_ratio(F.col("tp"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(safe_ratio(F.col("tp"), F.col("support")), F.lit(0.0))
    out = out.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
                    F.lit(0.0))
    return out.withColumn("f1", f1)


def weighted_metrics(preds: DataFrame, by: tuple[str, ...] = ("model",)) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 per group."""
    report = classification_report(preds, by)
    summed = report.groupBy(*by).agg(
        F.sum("support").alias("n"), F.sum("tp").alias("tp"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    return summed.select(
        *by, F.col("n").cast("bigint").alias("n"), safe_ratio(F.col("tp"), F.col("n")).alias("accuracy"),
        safe_ratio(F.col("wp"), F.col("n")).alias("weighted_precision"),
        safe_ratio(F.col("wr"), F.col("n")).alias("weighted_recall"),
        safe_ratio(F.col("wf"), F.col("n")).alias("weighted_f1"))


def running_accuracy(preds: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Each model's counts and accuracy so far after every message, in message-time order.

    Rows are ordered by (msg_time, partition, offset) within a model.  The
    running sums use time chunks (one hour by default) so a model's whole
    history is never sorted in a single task.
    """
    flagged = preds.select("model", "partition", "offset", "msg_time",
                           F.lit(1).alias("r"), F.col("prediction").isNotNull().cast("int").alias("s"),
                           is_correct().cast("int").alias("c"))
    chunk = F.floor(F.unix_seconds("msg_time") / F.lit(chunk_seconds))
    running = chunked_running(flagged, ["model"], chunk, [F.col("msg_time"), F.col("partition"), F.col("offset")],
                              {"r": F.col("r"), "s": F.col("s"), "c": F.col("c")})
    out = running.select("model", "partition", "offset", F.col("run_r").cast("bigint").alias("seq"),
                         F.col("run_r").cast("bigint").alias("received"),
                         F.col("run_s").cast("bigint").alias("scored"),
                         F.col("run_c").cast("bigint").alias("correct"))
    return with_ratios(out)


def _score_chunk(score_col: Column) -> Column:
    """A monotone bucket of a probability, fine near 0 and near 1 (logit scale)."""
    clipped = F.least(F.greatest(score_col, F.lit(1e-300)), F.lit(1.0 - 1e-16))
    logit = F.log(clipped / (F.lit(1.0) - clipped))
    return F.when(score_col <= 0, F.lit(-10**9)).when(score_col >= 1, F.lit(10**9)) \
        .otherwise(F.floor(logit * F.lit(64)).cast("bigint"))


def roc_auc_one_vs_rest(preds: DataFrame) -> DataFrame:
    """Area under the ROC curve per model and class, scoring by that class's probability.

    AUC is the rank-sum statistic: for each positive, the negatives scored
    below it plus half the negatives tied with it.  Rows are first collapsed
    to distinct (model, class, score) with positive and negative counts, then
    negatives below each score are a running sum in score order, computed in
    score chunks so no (model, class) is sorted whole in one task.
    """
    rows = preds.where(F.col("probability").isNotNull() & F.col("label").isNotNull()
                       & (F.col("label") >= 0) & (F.col("label") < F.size("probability")))
    per_class = rows.select("model", "label", F.posexplode("probability").alias("cls", "score"))
    per_class = per_class.select("model", F.col("cls").cast("bigint").alias("cls"), "score",
                                 (F.col("label") == F.col("cls")).alias("pos"))
    distinct = per_class.groupBy("model", "cls", "score").agg(
        F.count_if("pos").alias("n_pos"), F.count_if(~F.col("pos")).alias("n_neg"))
    running = chunked_running(distinct, ["model", "cls"], _score_chunk(F.col("score")), [F.col("score")],
                              {"neg": F.col("n_neg")}, include_current=False)
    summed = running.groupBy("model", "cls").agg(
        F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"),
        F.sum(F.col("n_pos") * (F.col("run_neg") + F.col("n_neg") * F.lit(0.5))).alias("wins"))
    return summed.where((F.col("n_pos") > 0) & (F.col("n_neg") > 0)).select(
        "model", F.col("cls").alias("label"), F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"),
        (F.col("wins") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))).alias("auc"))


def model_agreement(preds: DataFrame) -> DataFrame:
    """Pairwise agreement of models on the messages both scored.

    An equi-join on the message, so each message meets only the handful of
    models that scored it.
    """
    scored = preds.where(F.col("prediction").isNotNull()).select("model", "partition", "offset", "label",
                                                                   "prediction")
    a = scored.alias("a")
    b = scored.alias("b")
    pairs = a.join(b, (F.col("a.partition") == F.col("b.partition")) & (F.col("a.offset") == F.col("b.offset"))
                   & (F.col("a.model") < F.col("b.model")))
    label = F.col("a.label")
    both_wrong = label.isNotNull() & (label.cast("double") != F.col("a.prediction")) \
        & (label.cast("double") != F.col("b.prediction"))
    agg = pairs.groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")).agg(
        F.count(F.lit(1)).alias("n_both"),
        F.count_if(F.col("a.prediction") == F.col("b.prediction")).alias("n_agree"),
        F.count_if(both_wrong).alias("both_wrong"))
    return agg.select("model_a", "model_b", "n_both", "n_agree",
                      safe_ratio(F.col("n_agree"), F.col("n_both")).alias("agreement"), "both_wrong")


def confidence_calibration(preds: DataFrame, bins: int = 10) -> DataFrame:
    """Mean top-class probability against accuracy, in equal-width confidence bins."""
    rows = preds.where(F.col("probability").isNotNull() & F.col("prediction").isNotNull()
                       & F.col("label").isNotNull())
    conf = F.array_max("probability")
    binned = rows.select("model", conf.alias("confidence"),
                         F.least(F.floor(conf * F.lit(bins)), F.lit(bins - 1)).cast("int").alias("bin"),
                         is_correct().cast("int").alias("c"))
    return binned.groupBy("model", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("confidence").alias("mean_confidence"), F.avg("c").alias("accuracy"))


def daily_counts(preds: DataFrame) -> DataFrame:
    return preds.groupBy("model", F.to_date("msg_time").alias("day")).agg(*count_measures())


def daily_accuracy_trend(preds: DataFrame) -> DataFrame:
    return with_ratios(daily_counts(preds), received=False)


def unscored_breakdown(preds: DataFrame) -> DataFrame:
    """Per model and day: messages scored, undecodable (no label) and filtered out."""
    return preds.groupBy("model", F.to_date("msg_time").alias("day")).agg(
        F.count(F.lit(1)).alias("received"), F.count("prediction").alias("scored"),
        F.count_if(F.col("label").isNull()).alias("undecodable"),
        F.count_if(F.col("label").isNotNull() & F.col("prediction").isNull()).alias("filtered"))


def rising_sections(preds: DataFrame, recent_days: int = 7, top: int = 3) -> DataFrame:
    """Predictions whose volume in the last week grew most over the week before, per model and day.

    Daily counts are small; each day's count is sent to the 2 x 7 target days
    it contributes to (7 as recent, 7 as previous), summed, and kept only for
    days on which the model scored a message.  No grid of days by classes is built.
    """
    scored = preds.where(F.col("prediction").isNotNull())
    daily = scored.groupBy("model", "prediction", F.to_date("msg_time").alias("d0")).agg(
        F.count(F.lit(1)).alias("n"))
    shifts = F.array(*[F.lit(i) for i in range(2 * recent_days)])
    spread = daily.select("model", "prediction", "n", F.explode(shifts).alias("k"), "d0").select(
        "model", "prediction", F.date_add("d0", F.col("k")).alias("day"),
        F.when(F.col("k") < recent_days, F.col("n")).otherwise(0).alias("recent_n"),
        F.when(F.col("k") >= recent_days, F.col("n")).otherwise(0).alias("previous_n"))
    summed = spread.groupBy("model", "day", "prediction").agg(
        F.sum("recent_n").cast("bigint").alias("recent"), F.sum("previous_n").cast("bigint").alias("previous"))
    active = scored.select("model", F.to_date("msg_time").alias("day")).distinct()
    kept = summed.where(F.col("recent") > 0).join(active, ["model", "day"], "left_semi")
    growth = (F.col("recent") + 1).cast("double") / (F.col("previous") + 1).cast("double")
    ranked = kept.withColumn("growth", growth).withColumn("rank", F.row_number().over(
        Window.partitionBy("model", "day").orderBy(F.col("growth").desc(), F.col("recent").desc(),
                                                   F.col("prediction").asc())).cast("int"))
    return ranked.where(F.col("rank") <= top).select("model", "day", "rank", "prediction", "recent", "previous",
                                                     "growth")


def scoring_lag(preds: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Seconds from message time to indexing per model and UTC day: count, median, 90th percentile, max.

    Percentiles are ``percentile_approx`` summaries of bounded size per
    group, so a busy day does not gather its rows in one task.
    """
    lag = (F.unix_micros("indexed_at") - F.unix_micros("msg_time")) / F.lit(1_000_000.0)
    rows = preds.select("model", F.to_date("msg_time").alias("day"), lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return rows.groupBy("model", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("lag").alias("max_lag")) \
        .select("model", "day", "n", F.col("q")[0].alias("p50_lag"), F.col("q")[1].alias("p90_lag"), "max_lag")


def top_confusions(named: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent (true section, predicted section) errors per model.

    Expects rows with true_section and predicted_section named; errors are
    rows where both are known and differ.
    """
    errors = named.where(F.col("true_section").isNotNull() & F.col("predicted_section").isNotNull()
                         & (F.col("true_section") != F.col("predicted_section")))
    counted = errors.groupBy("model", "true_section", "predicted_section").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("model").orderBy(F.col("n").desc(), F.col("true_section"), F.col("predicted_section"))
    ranked = counted.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("model", "rank", "true_section", "predicted_section", "n")
