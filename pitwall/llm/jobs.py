"""The operations of this package applied to whole tables of a folder of Parquet files.

Every job takes a session and the folder that holds ``documents.parquet``, ``embeddings.parquet``
and the others, and returns one row per result with digests of texts instead of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import conversations, decontamination, hard_negatives, language_id, license_scan, line_dedup, nearest, pieces, sharding, simhash, suffix_dedup, toxicity, turn_repair


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a document holds a passage of the benchmark."""
    return decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    dealt = sharding.shard_documents(_table(spark, folder, "documents"), 24)
    return dealt.select("doc_id", "size", F.crc32("text").alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier."""
    kept = suffix_dedup.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    apart = language_id.held_out(F.col("doc_id"), 4, 2)
    found = language_id.identify(docs, language_id.learn_profiles(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, with their fingerprints."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    apart = language_id.held_out(F.col("doc_id"), 3, 1)
    scored = toxicity.learn(toxicity.labelled_texts(docs, labels.where(~apart))).score(docs)
    return scored.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Digests of what can be read back from the transcript of every conversation."""
    written = conversations.format_conversations(conversations.reply_chains(messages))
    turns = conversations.read_turns(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = conversations.trained_text(F.col("formatted"), F.col("loss_spans"))
    return written.select(
        F.col("tree_id").alias("conv_id"), F.size(turns).cast("long").alias("n_turns"), _sha256(said).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), _sha256(trained).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that a smaller one holds."""
    kept = line_dedup.dedup_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document and the text read back from them."""
    return pieces.encode_and_decode(_table(spark, folder, "documents"), pieces.Vocabulary.load(model_file))


def _labels(*places: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.concat(*[place["label"] for place in places]))), ",")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def hard_negatives_of_vectors(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector and each of its five positives."""
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def repaired_conversations(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of the messages of every conversation listed, digests for texts.

    A conversation without messages has no faults, no edits and the digest of an empty text.
    """
    listed = conversations.select(F.col("conv_id").cast("long").alias("listed")).distinct()
    found = turn_repair.summarise_repairs(turn_repair.repair_turns(messages))
    numbers = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return listed.join(found, F.col("listed").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("listed").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired", _sha256(F.lit(""))).alias("repaired_sha256")
    )


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = license_scan.scan_licenses(_table(spark, folder, "documents"))
    starts = F.transform("phrases", lambda place: place["start"])
    whole = F.filter("notices", lambda notice: notice["covered"] >= license_scan.COVERED)
    share = F.greatest(F.array_max(F.transform("notices", lambda notice: notice["covered"])), F.when(F.size("phrases") > 0, 1.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        _labels(F.col("phrases")).alias("base_labels"), _labels(F.col("phrases"), whole).alias("labels"), F.coalesce(share, F.lit(0.0)).alias("score"),
    )
