"""Reports over the prediction log: deduplication, accuracy, per-class metrics, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswire.operators import labels as L
from presswire.operators import predictions as P
from presswire.plans import sql_parts as S
from presswire.plans.corpus import utc
from presswire.sources.tables import read_table


def _log(spark: SparkSession, folder: str) -> DataFrame:
    utc(spark)
    return read_table(spark, folder, "prediction_log")


def deduped(spark: SparkSession, folder: str) -> DataFrame:
    return P.dedupe_prediction_log(_log(spark, folder))


def dedupe_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """One prediction per model and message: the last write, with the number of writes."""
    return deduped(spark, folder)


DEDUPE_PREDICTION_LOG_SQL = "WITH" + S.DEDUPED_LOG + """
SELECT * FROM deduped_log"""


def flag_correct(spark: SparkSession, folder: str) -> DataFrame:
    """Each prediction scored 1.0 when right, 0.0 when wrong, null when not comparable."""
    return P.flag_correct(deduped(spark, folder)).select("model", "partition", "offset", "score")


FLAG_CORRECT_SQL = "WITH" + S.DEDUPED_LOG + """
SELECT model, partition, "offset",
       CASE WHEN label IS NULL OR prediction IS NULL THEN NULL
            WHEN label::DOUBLE = prediction THEN 1.0 ELSE 0.0 END AS score
FROM deduped_log"""


def filter_correct(spark: SparkSession, folder: str) -> DataFrame:
    """Only the correctly classified predictions."""
    return P.filter_correct(deduped(spark, folder)).select("model", "partition", "offset", "label", "msg_time")


FILTER_CORRECT_SQL = "WITH" + S.DEDUPED_LOG + """
SELECT model, partition, "offset", label, msg_time FROM deduped_log WHERE label::DOUBLE = prediction"""


def accuracy_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy over scored messages and over all received messages, per model."""
    return P.accuracy_by_model(deduped(spark, folder))


ACCURACY_BY_MODEL_SQL = "WITH" + S.DEDUPED_LOG + """
SELECT model, count(*)::BIGINT AS received, count(prediction)::BIGINT AS scored,
       count(*) FILTER (WHERE label::DOUBLE = prediction)::BIGINT AS correct,
       CASE WHEN count(prediction) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE label::DOUBLE = prediction) / count(prediction) END AS accuracy,
       count(*) FILTER (WHERE label::DOUBLE = prediction) / count(*) AS accuracy_received
FROM deduped_log GROUP BY model"""

_CELLS = "WITH" + S.DEDUPED_LOG + """,
scored AS (SELECT * FROM deduped_log WHERE label IS NOT NULL AND prediction IS NOT NULL),
classes AS (SELECT model, label::DOUBLE AS cls FROM scored UNION SELECT model, prediction FROM scored),
report AS (
    SELECT c.model, c.cls::BIGINT AS label,
           (SELECT count(*) FROM scored s WHERE s.model = c.model AND s.label::DOUBLE = c.cls)::BIGINT AS support,
           (SELECT count(*) FROM scored s WHERE s.model = c.model AND s.prediction = c.cls)::BIGINT AS predicted,
           (SELECT count(*) FROM scored s WHERE s.model = c.model AND s.prediction = c.cls
                                              AND s.label::DOUBLE = c.cls)::BIGINT AS tp
    FROM classes c
),
report_f AS (
    SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
              CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
    FROM report
),
report_full AS (
    SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
    FROM report_f
)"""


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Support, precision, recall and F1 per model and class."""
    return P.classification_report(deduped(spark, folder))


CLASSIFICATION_REPORT_SQL = _CELLS + """
SELECT model, label, support, predicted, tp, precision, recall, f1 FROM report_full"""


def weighted_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 per model."""
    return P.weighted_metrics(deduped(spark, folder))


WEIGHTED_METRICS_SQL = _CELLS + """
SELECT model, sum(support)::BIGINT AS n, sum(tp) / sum(support) AS accuracy,
       sum(precision * support) / sum(support) AS weighted_precision,
       sum(recall * support) / sum(support) AS weighted_recall,
       sum(f1 * support) / sum(support) AS weighted_f1
FROM report_full GROUP BY model"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions counted by true and predicted label, per model."""
    return P.confusion_matrix(deduped(spark, folder))


CONFUSION_MATRIX_SQL = "WITH" + S.DEDUPED_LOG + """
SELECT model, label, prediction, count(*)::BIGINT AS n FROM deduped_log
WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL"""


def running_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's accuracy so far after every message, in message-time order."""
    return P.running_accuracy(deduped(spark, folder))


RUNNING_ACCURACY_SQL = "WITH" + S.DEDUPED_LOG + """,
run AS (
    SELECT model, partition, "offset",
           row_number() OVER w AS seq,
           count(*) OVER w AS received,
           count(prediction) OVER w AS scored,
           sum(CASE WHEN label::DOUBLE = prediction THEN 1 ELSE 0 END) OVER w AS correct
    FROM deduped_log
    WINDOW w AS (PARTITION BY model ORDER BY msg_time, partition, "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model, partition, "offset", seq::BIGINT AS seq, received::BIGINT AS received, scored::BIGINT AS scored,
       correct::BIGINT AS correct, CASE WHEN scored = 0 THEN NULL ELSE correct / scored END AS accuracy,
       correct / received AS accuracy_received
FROM run"""


def roc_auc_one_vs_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve per model and class, one class against the rest."""
    return P.roc_auc_one_vs_rest(deduped(spark, folder))


ROC_AUC_ONE_VS_REST_SQL = "WITH" + S.DEDUPED_LOG + """,
rows AS (
    SELECT model, label, probability FROM deduped_log
    WHERE probability IS NOT NULL AND label IS NOT NULL AND label >= 0 AND label < len(probability)
),
scores AS (
    SELECT model, label, (generate_subscripts(probability, 1) - 1)::BIGINT AS cls, unnest(probability) AS score
    FROM rows
),
ranked AS (
    SELECT model, cls, label = cls AS pos,
           rank() OVER (PARTITION BY model, cls ORDER BY score) AS r_lo,
           count(*) OVER (PARTITION BY model, cls ORDER BY score RANGE BETWEEN CURRENT ROW AND CURRENT ROW) AS ties
    FROM scores
)
SELECT model, cls AS label, count(*) FILTER (WHERE pos)::BIGINT AS n_pos, count(*) FILTER (WHERE NOT pos)::BIGINT AS n_neg,
       (sum(CASE WHEN pos THEN r_lo + (ties - 1) / 2.0 ELSE 0 END)
        - count(*) FILTER (WHERE pos) * (count(*) FILTER (WHERE pos) + 1) / 2.0)
       / (count(*) FILTER (WHERE pos) * count(*) FILTER (WHERE NOT pos)) AS auc
FROM ranked GROUP BY model, cls
HAVING count(*) FILTER (WHERE pos) > 0 AND count(*) FILTER (WHERE NOT pos) > 0"""


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often each pair of models agrees, and is wrong together, on messages both scored."""
    return P.model_agreement(deduped(spark, folder))


MODEL_AGREEMENT_SQL = "WITH" + S.DEDUPED_LOG + """,
scored AS (SELECT * FROM deduped_log WHERE prediction IS NOT NULL)
SELECT a.model AS model_a, b.model AS model_b, count(*)::BIGINT AS n_both,
       count(*) FILTER (WHERE a.prediction = b.prediction)::BIGINT AS n_agree,
       count(*) FILTER (WHERE a.prediction = b.prediction) / count(*) AS agreement,
       count(*) FILTER (WHERE a.label IS NOT NULL AND a.label::DOUBLE <> a.prediction
                        AND a.label::DOUBLE <> b.prediction)::BIGINT AS both_wrong
FROM scored a JOIN scored b ON a.partition = b.partition AND a."offset" = b."offset" AND a.model < b.model
GROUP BY ALL"""


def confidence_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Mean top-class probability against accuracy in ten confidence bins, per model."""
    return P.confidence_calibration(deduped(spark, folder))


CONFIDENCE_CALIBRATION_SQL = "WITH" + S.DEDUPED_LOG + """
SELECT model, least(floor(10 * list_max(probability)), 9)::INTEGER AS bin, count(*)::BIGINT AS n,
       avg(list_max(probability)) AS mean_confidence,
       avg(CASE WHEN label::DOUBLE = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM deduped_log WHERE probability IS NOT NULL AND prediction IS NOT NULL AND label IS NOT NULL
GROUP BY ALL"""


def name_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions with section names in place of label numbers."""
    codes = read_table(spark, folder, "section_codes")
    named = L.name_labels(L.name_labels(deduped(spark, folder), codes, "label", "true_section"),
                          codes, "prediction", "predicted_section")
    return named.select("model", "partition", "offset", "msg_time", "true_section", "predicted_section")


NAME_PREDICTIONS_SQL = "WITH" + S.DEDUPED_LOG + """
SELECT d.model, d.partition, d."offset", d.msg_time, t.section AS true_section, p.section AS predicted_section
FROM deduped_log d
LEFT JOIN section_codes t ON t.label = d.label
LEFT JOIN section_codes p ON p.label::DOUBLE = d.prediction"""


def unscored_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and day: messages received, scored, undecodable and filtered out."""
    return P.unscored_breakdown(deduped(spark, folder))


UNSCORED_BREAKDOWN_SQL = "WITH" + S.DEDUPED_LOG + """
SELECT model, (msg_time AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS received,
       count(prediction)::BIGINT AS scored, count(*) FILTER (WHERE label IS NULL)::BIGINT AS undecodable,
       count(*) FILTER (WHERE label IS NOT NULL AND prediction IS NULL)::BIGINT AS filtered
FROM deduped_log GROUP BY ALL"""


def daily_accuracy_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's accuracy per UTC day of message time."""
    return P.daily_accuracy_trend(deduped(spark, folder))


DAILY_ACCURACY_TREND_SQL = "WITH" + S.DEDUPED_LOG + """
SELECT model, (msg_time AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS received,
       count(prediction)::BIGINT AS scored, count(*) FILTER (WHERE label::DOUBLE = prediction)::BIGINT AS correct,
       CASE WHEN count(prediction) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE label::DOUBLE = prediction) / count(prediction) END AS accuracy
FROM deduped_log GROUP BY ALL"""


def rising_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and day, the three predicted sections whose weekly volume grew most."""
    return P.rising_sections(deduped(spark, folder))


RISING_SECTIONS_SQL = "WITH" + S.DEDUPED_LOG + """,
scored AS (SELECT model, prediction, (msg_time AT TIME ZONE 'UTC')::DATE AS d FROM deduped_log
           WHERE prediction IS NOT NULL),
days AS (SELECT DISTINCT model, (msg_time AT TIME ZONE 'UTC')::DATE AS day FROM deduped_log
         WHERE prediction IS NOT NULL),
preds AS (SELECT DISTINCT model, prediction FROM scored),
counts AS (
    SELECT days.model, days.day, preds.prediction,
           (SELECT count(*) FROM scored s WHERE s.model = days.model AND s.prediction = preds.prediction
                AND s.d BETWEEN days.day - 6 AND days.day)::BIGINT AS recent,
           (SELECT count(*) FROM scored s WHERE s.model = days.model AND s.prediction = preds.prediction
                AND s.d BETWEEN days.day - 13 AND days.day - 7)::BIGINT AS previous
    FROM days JOIN preds ON days.model = preds.model
)
SELECT * FROM (
    SELECT model, day, row_number() OVER (PARTITION BY model, day
                                          ORDER BY (recent + 1) / (previous + 1) DESC, recent DESC, prediction ASC)::INTEGER AS rank,
           prediction, recent, previous, (recent + 1) / (previous + 1) AS growth
    FROM counts WHERE recent > 0)
WHERE rank <= 3"""


def scoring_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far indexing trails message time, per model and day (median, 90th percentile, max seconds)."""
    return P.scoring_lag(deduped(spark, folder))


def top_confusions(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each model's most frequent section confusions, by name, for the dashboard."""
    codes = read_table(spark, folder, "section_codes")
    named = L.name_labels(L.name_labels(deduped(spark, folder), codes, "label", "true_section"),
                          codes, "prediction", "predicted_section")
    return P.top_confusions(named, k)


TOP_CONFUSIONS_SQL = "WITH" + S.DEDUPED_LOG + """,
named AS (
    SELECT d.model, t.section AS true_section, p.section AS predicted_section
    FROM deduped_log d
    JOIN section_codes t ON t.label = d.label
    JOIN section_codes p ON p.label::DOUBLE = d.prediction
    WHERE t.section <> p.section
),
counted AS (SELECT model, true_section, predicted_section, count(*)::BIGINT AS n FROM named GROUP BY ALL)
SELECT model, rank, true_section, predicted_section, n FROM (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY n DESC, true_section, predicted_section)::INTEGER AS rank
    FROM counted)
WHERE rank <= 5"""
