"""presswire: news-section classification and trend analytics on Apache Spark.

The package ingests saved search-response pages and topic messages, cleans and
featurizes article text, trains and compares MLlib classifiers, scores message
streams with Structured Streaming, and reports accuracy and trends over the
predictions.  Every job is a DataFrame plan that Spark partitions and shuffles;
no article text passes through the Spark driver.

Layout:
  sources/    explicit schemas, table readers, file sources and sinks
  functions/  column expressions: text cleaning, language, record codec
  operators/  DataFrame -> DataFrame building blocks
  ml/         feature pipelines, classifiers, folds, tuning, model storage
  streaming/  streaming jobs built on the same operators
  plans/      end-to-end jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"
