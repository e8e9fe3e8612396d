"""The corpus operators applied to whole tables: functions of a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm import (
    embedding_dedup,
    hard_negatives,
    main_text,
    mixing,
    packing,
    periodic_runs,
    pii,
    quality,
    repeated_bytes,
    repeated_passages,
    search,
    simhash,
)

MIX_WEIGHTS = {
    "form": {"note": 0.1, "article": 0.6, "book": 0.3},
    "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1},
}
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_tree() -> dict:
    """Levels of the source tree: form by length, language, source."""
    size = F.char_length("text")
    form = F.when(size < 1000, "note").when(size < 12_000, "article").when(size >= 12_000, "book")
    return {"form": form, "lang": F.col("lang"), "source": F.col("source")}


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece with a checksum of its ids."""
    cut = packing.pieces(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    digest = cut.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(digest)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by SimHash fingerprints within 3 bits; fingerprints as 16 hexadecimal digits."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate personal data, and terms that disclose it, in every document."""
    found = pii.find_personal_data(_table(spark, folder, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != pii.TERM)

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, pii.KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Choose documents by the target weights of forms and languages, with up to 4 passes over scarce sources."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    chosen = mixing.mix(docs, source_tree(), MIX_WEIGHTS, share=0.8, max_epochs=4)
    return chosen.select("doc_id", source_tree()["form"].alias("form"), "lang", "source", "copies")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove words in passages of 35 words that occur more than once; kept words as a checksum."""
    kept = repeated_passages.remove_repeated(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all embeddings by cosines of 0.9 or more and count each one's direct links."""
    return embedding_dedup.near_duplicates(_table(spark, folder, "embeddings"))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove bytes in strings of 50 that an earlier document has; kept bytes as a checksum."""
    kept = repeated_bytes.remove_repeated(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Tell documents that read like those labelled good from the rest."""
    labels = _table(spark, folder, "labels")
    return quality.classify(_table(spark, folder, "documents"), labels.where("quality = 1"))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best BM25 matches among all documents for the whole text of every hundredth one."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    queries = docs.where("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id")
    return search.search(search.build_index(docs), queries)


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page with its length."""
    found = main_text.extract(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def periodic_runs_report(docs: DataFrame) -> DataFrame:
    """Count the periodic runs of words in every document and describe the longest; all runs and the words left as checksums."""
    found = periodic_runs.find_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"])))
    found = found.withColumn("longest", longest).select(
        "*",
        (-F.col("longest")["col2"]).alias("start"),
        F.col("longest")["length"].alias("length"),
        (-F.col("longest")["col3"]).alias("period"),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "start",
        "length",
        "period",
        F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def mine_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector among all others."""
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)
