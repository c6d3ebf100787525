"""Predefined ``(spark, data_dir)`` queries that run each operator with standard settings on a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions import named
from gaugeworks.llm.decontamination import find_contamination
from gaugeworks.llm.extraction import extract_main_text, fit_extractor, label_by_markup
from gaugeworks.llm.folder import read_corpus, severity_model
from gaugeworks.llm.language import fit_languages, identify_language
from gaugeworks.llm.mixing import Mixture
from gaugeworks.llm.pii import find_personal_data, fit_span_model
from gaugeworks.llm.pii_candidates import BASE_KINDS
from gaugeworks.llm.search import top_inner_products
from gaugeworks.llm.sharding import assign_shards
from gaugeworks.llm.simhash import near_duplicate_groups
from gaugeworks.llm.toxicity import score_toxicity
from gaugeworks.llm.urls import ALLOW, BLOCK, Rule, classify_urls

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every fiftieth embedding, excluding self-matches."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its assigned shard."""
    return assign_shards(read_corpus(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap counts, contaminated spans and a digest of the matched item ids."""
    overlap = find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    item_cols = named(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        *item_cols,
        "contaminated",
        *named(spans=_format_spans("spans")),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and whether it is flagged as toxic."""
    scored = score_toxicity(
        read_corpus(spark, data_dir, "documents"), severity_model(spark, data_dir)
    )
    return scored.select("doc_id", "severity", "grade", "toxic_probability", "toxic")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching rule, falling back to similarity to rule-matched pages."""
    classified = classify_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split. The rest are marked ``held_out``."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.select("*", *named(held_out="crc32(string(doc_id)) % 4 <=> 2"))
    predictions = identify_language(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mixture 1.5 times the corpus size."""
    return Mixture(read_corpus(spark, data_dir, "documents")).report()


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages that have explicit article markup."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(label_by_markup(pages)))
    return extracted.select(
        "page_id", "url", "text", *named(n_chars="bigint(length(text))"), "confidence"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans matched by strict patterns."""
    docs = read_corpus(spark, data_dir, "documents")
    detections = find_personal_data(docs, fit_span_model(docs))
    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = '{kind}')))"
        for kind in BASE_KINDS
    }
    digest = (
        f"sha2({_format_spans('filter(spans, span -> span.base)', 'span.kind')}, 256)"
    )
    return detections.select(
        "doc_id",
        *named(**counts, base_sha256=digest, spans=_format_spans("spans", "span.kind")),
    )


def _format_spans(spans: str, label: str = "NULL") -> str:
    """Build SQL that formats spans as comma-separated ``label:start:end``, or ``start:end`` without a label."""
    return f"array_join(transform({spans}, span -> concat_ws(':', {label}, span.start, span.end)), ',')"
