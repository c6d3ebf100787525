"""Helpers for reading a corpus directory and fitting a toxicity model on it.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.llm.toxicity import SeverityModel, fit_severity


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table from a corpus directory without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit a toxicity model on the labelled documents. ``toxic`` is the severity grade, with any number of levels."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels")
    return fit_severity(docs, labels, grade_col="toxic")
