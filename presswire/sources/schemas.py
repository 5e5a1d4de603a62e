"""Explicit schemas of every table the jobs read.

Reading with a declared schema avoids inference scans, keeps types stable when
a file lacks a column, and lets Parquet prune nested fields.
"""

from pyspark.sql import types as T

ARTICLE_FIELDS = T.StructType([
    T.StructField("headline", T.StringType()),
    T.StructField("bodyText", T.StringType()),
])

RESULT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("sectionName", T.StringType()),
    T.StructField("webPublicationDate", T.StringType()),
    T.StructField("fields", ARTICLE_FIELDS),
])

RESPONSE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("total", T.IntegerType()),
    T.StructField("currentPage", T.IntegerType()),
    T.StructField("pages", T.IntegerType()),
    T.StructField("pageSize", T.IntegerType()),
    T.StructField("results", T.ArrayType(RESULT)),
])

NEWS_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("from_date", T.StringType()),
    T.StructField("to_date", T.StringType()),
    T.StructField("page_number", T.IntegerType()),
    T.StructField("response", RESPONSE),
])

# The schema of a message topic source: the same columns a Kafka source gives.
NEWS_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

PREDICTION_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("indexed_at", T.TimestampType()),
    T.StructField("label", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
])

SECTION_CODES = T.StructType([
    T.StructField("section", T.StringType()),
    T.StructField("label", T.LongType()),
])

LEMMA_LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

TABLES = {
    "news_pages": NEWS_PAGES,
    "news_messages": NEWS_MESSAGES,
    "prediction_log": PREDICTION_LOG,
    "section_codes": SECTION_CODES,
    "lemma_lexicon": LEMMA_LEXICON,
    "documents": DOCUMENTS,
}
