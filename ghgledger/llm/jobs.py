"""Jobs that apply the text operators to whole tables under a root folder.

Each takes (spark, root) and returns a DataFrame with one row per document, page or
vector; digests of long results make runs comparable without storing texts again.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgledger.llm import (
    byte_bpe,
    embeddings,
    html_text,
    language_model,
    lexical_search,
    mixing,
    personal_data,
    quality_rules,
    resampling,
    secret_scan,
    simhash,
    spelling,
    toxicity,
)
from ghgledger.session import cut_lineage
from ghgledger.sources.tables import read_table


def held_out(id: Column) -> Column:
    """A fifth of all documents, by their id, that no model learns from."""
    return F.crc32(id.cast("string")) % 5 == 0


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A toxicity model fitted to the labels outside the held-out fifth."""
    return toxicity.train_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity and list the sentences that cause it."""
    documents = read_table(spark, root, "documents")
    model = toxicity_model(documents, read_table(spark, root, "labels"))
    scored = documents.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("found"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.score").alias("score"),
                         (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         F.col("found.sentences").alias("sentences"))


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Find personal data in every document: counts by kind and all spans."""
    spans = read_table(spark, root, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("s"))
    base = personal_data.KINDS[:4]
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("s", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select("doc_id", *map(count, base),
                        F.sha2(listed(F.filter("s", lambda x: x["kind"].isin(*base))), 256).alias("base_sha256"),
                        listed(F.col("s")).alias("spans"))


def byte_bpe_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids again and return digests of both."""
    coded = byte_bpe.bpe_round_trip(F.col("text"), byte_bpe.read_vocabulary(spark))
    coded = read_table(spark, root, "documents").select("doc_id", coded.alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        "decoded_sha256")


def embedding_links_job(spark: SparkSession, root: str) -> DataFrame:
    """Link all embeddings with a cosine of at least 0.95."""
    return embeddings.embedding_links(read_table(spark, root, "embeddings"))


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """Mix all sources to their target weights; the words taken of each document."""
    rows, _ = mixing.mix_sources(read_table(spark, root, "documents"))
    return rows.select("doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
                       (F.col("size") * F.col("repeats")).cast("long").alias("taken"))


def simhash_job(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose fingerprints differ in at most four bits."""
    groups = simhash.simhash_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def html_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", html_text.html_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document and decide by the quality rules whether it is kept."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    judged = quality_rules.apply_rules(documents, quality_rules.order_rules(documents))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def resampling_job(spark: SparkSession, root: str) -> DataFrame:
    """Weigh every document by how much more likely it is among good texts, and draw the best."""
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    return resampling.resample(read_table(spark, root, "documents"), labels)


def secret_filter(spark: SparkSession) -> RandomForestClassificationModel:
    """The forest that tells secrets from other long strings."""
    return secret_scan.train_secret_filter(secret_scan.labelled_findings(spark))


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """All strings in documents that look like secrets, with the forest's verdict."""
    return secret_scan.scan_secrets(read_table(spark, root, "documents"), secret_filter(spark))


def spelling_job(spark: SparkSession, root: str) -> DataFrame:
    """Group the spelling variants of all long words of the documents, planted misspellings included."""
    words = spelling.count_words(read_table(spark, root, "documents"), noise=True)
    return spelling.spelling_forms(cut_lineage(words))


def language_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a language model that learns from four fifths of them."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    training = documents.where(~held)
    counts = cut_lineage(language_model.count_tokens(training))
    model = language_model.fit(training, counts)
    return language_model.score_texts(documents.withColumn("held_out", held), model, counts)


def lexical_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for the text of each benchmark item."""
    return lexical_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
