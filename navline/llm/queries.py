"""Corpus queries over a folder of extracts: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navline.llm import (
    decontaminate, languages, licences, maintext, manifest, mixing, quality, repeats, shards, simhash, tokens, toxicity, whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint over three-word shingles and its group within three differing bits."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle=3, distance=3, seed=42)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and the quality verdict of every document."""
    columns = ("doc_id", *quality.BASE, "base_failed", "kept", "class_distance", "word_distance")
    return quality.assess(_table(spark, folder, "documents")).select(*columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the edits between them."""
    return decontaminate.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    placed = shards.shard_documents(_table(spark, folder, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2, 3 in turn."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of every document by a public byte-level vocabulary."""
    return tokens.count_tokens(_table(spark, folder, "documents"), tokens.default_vocabulary())


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return licences.find_licences(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of low quality and that it is toxic, and the verdict on the latter."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), F.col("toxic").alias("toxicity"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, ["low_quality", "toxicity"]))
    return scored.withColumn("toxic", F.col("toxicity") >= 0.5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by models of those whose id does not fall to the held-out fifth."""
    docs = _table(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    )
    models = languages.fit_languages(docs.where(~F.col("held_out") & F.col("doc_id").isNotNull()))
    scored = languages.score_languages(docs, models, keep=("held_out",))
    return scored.select("doc_id", "held_out", "lang_pred", "score", "entropy", "rejected")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of thirty words or more that an earlier one already has."""
    return repeats.remove_repeats(_table(spark, folder, "documents"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the Merkle manifest, checked after half of the documents lose their line feeds."""
    docs = _table(spark, folder, "documents")
    values = ["doc_id", "source", "lang", "n_chars", "text"]
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    changed = F.when(chosen, F.translate("text", "\n", "")).otherwise(F.col("text"))
    docs = docs.withColumn("given", manifest.row_digest(*[changed if v == "text" else F.col(v) for v in values]))
    proven = manifest.dataset_manifest(docs, values, keep=("doc_id", "given"))
    folded = proven.withColumn("folded_root", manifest.fold(F.col("given"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the sixteen components of most variance, scaled to variance one."""
    white = whitening.whiten(_table(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other parts of its host's template."""
    return maintext.extract_main_text(_table(spark, folder, "pages"))
