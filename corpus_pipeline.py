"""Build a sharded training mix from raw documents, materializing each stage's output in the shared folder.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the corpus
folder containing the labels and the benchmark. All stages except the last return exactly their input columns,
regardless of column names. Every stage processes texts without truncation and handles nulls in any column as well as
empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.llm.decontamination import drop_contaminated
from gaugeworks.llm.folder import read_corpus, severity_model
from gaugeworks.llm.mixing import Mixture
from gaugeworks.llm.sharding import assign_shards, rebalance_by_shard
from gaugeworks.llm.simhash import drop_near_duplicates
from gaugeworks.llm.toxicity import drop_toxic
from gaugeworks.workspace import TempFolderScope, scratch_scope, stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all copies of documents flagged as toxic by a model trained on the labels. Keep null and empty texts."""
    return drop_toxic(docs, severity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates, once. All texts without words are one group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all copies of documents with at least 5% benchmark overlap. Keep null and empty texts."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share of the word count."""
    return Mixture(docs).rows()


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` column and repartition by it. Copies of a document go to the same shard."""
    return rebalance_by_shard(assign_shards(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, deleting intermediate tables and keeping only the final output."""
    docs = read_corpus(spark, sf_dir, "documents")
    previous_scope = TempFolderScope(spark)
    for _, stage_fn in STAGES:
        output_scope = TempFolderScope(spark)
        with scratch_scope(spark):
            result_df = stage_fn(spark, docs, sf_dir)
            with output_scope.collecting():
                docs = stage(result_df)
        previous_scope.clear()
        previous_scope = output_scope
    return docs
