"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm.decontamination import find_contamination
from gaugeworks.llm.embedding_join import cluster_embeddings
from gaugeworks.llm.licenses import scan_licenses
from gaugeworks.llm.mixing import mix_sources
from gaugeworks.llm.quality import score_quality
from gaugeworks.llm.rows import text_bytes
from gaugeworks.llm.sharding import shard_documents
from gaugeworks.llm.simhash import cluster_by_simhash
from gaugeworks.llm.substrings import remove_repeated_passages
from gaugeworks.llm.toxicity import fit_subword_classifier
from gaugeworks.llm.url_templates import Rule, is_low_quality_page, classify_urls
from gaugeworks.sources.tables import read_table

SHARDS = 40

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def source_weights(sources: list[str | None]) -> list[int]:
    """Return the production mixing weights, cycling through 5, 2 and 1 across the sources."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL based on the fixed rules or its path template's rate of low-quality pages."""
    pages = read_table(spark, data_dir, "pages", spread=True)
    return classify_urls(
        pages.select("page_id", "url", is_low_quality_page("html").alias("bad")),
        URL_RULES,
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word passages and return a digest of each document's remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents", spread=True)
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, co-locating identical texts where they fit."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.crc32(text_bytes()).alias("text_crc32")
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return shard_documents(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources using the production weights and count the words sampled from each document."""
    mixture = mix_sources(
        read_table(spark, data_dir, "documents"), source_weights, shards=SHARDS
    )
    return mixture.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints over 3-word shingles differ in at most 3 bits."""
    clusters = cluster_by_simhash(read_table(spark, data_dir, "documents", spread=True))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, using a model trained without the labels of the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_subword_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licenses: base licenses matched by phrase, and licenses matched by notice text.

    `score` is 1 for a phrase match, otherwise the highest containment, or 0 if nothing matches.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    phrase_score = (F.size("places") > 0).cast("double")
    return scan_licenses(read_table(spark, data_dir, "documents", spread=True)).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        format_labels(F.col("places.label")).alias("base_labels"),
        format_labels(F.concat("places.label", "matches.label")).alias("labels"),
        F.greatest(phrase_score, F.array_max("matches.containment")).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents by co-training on labelled and unlabelled data."""
    return score_quality(
        read_table(spark, data_dir, "documents", spread=True),
        read_table(spark, data_dir, "labels"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least 80% of a benchmark item's 5-word shingles and report the best match."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    best_match = F.min_by("item_id", F.struct(-F.col("containment"), "item_id")).alias(
        "item_id"
    )
    aggregations = (
        F.count("*").alias("n_items"),
        F.max("containment").alias("containment"),
        best_match,
    )
    match_stats = matches.groupBy("doc_id").agg(*aggregations)
    doc_stats = (
        docs.select("doc_id")
        .join(match_stats, "doc_id", "left")
        .fillna(0, ["n_items", "containment"])
    )
    return doc_stats.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "containment",
        "item_id",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))
