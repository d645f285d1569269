"""The operators applied to a folder of Parquet tables: one function of (spark, tables_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgstats.llm import (
    archive,
    contamination,
    interleave,
    language,
    mixing_model,
    multi_index,
    packing,
    page_text,
    prefix_trie,
    quality,
    reputation,
    similarity_join,
    token_store,
)
from msgstats.llm.shared import new_folder
from msgstats.llm.tokens import tokenizer_path

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words inside ten-word windows of benchmark items and the items they come from."""
    found = contamination.find_contamination(
        _table(spark, tables_dir, "documents").select("doc_id", "text"),
        _table(spark, tables_dir, "benchmark"),
        window=10,
    )
    ids = F.array_sort(F.transform("found.item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page allowed or blocked, by url rules or else by its host's reputation.

    A page counts as good if the document taken from it, which has the page's id, is
    labelled as of good quality and not toxic.
    """
    judged = _table(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")
    )
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return reputation.filter_urls(pages, judged, URL_RULES).drop("url")


def mixture_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 40 shards that each hold the same mixture of sources."""
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = interleave.interleave(rows, shards=40, identity=["doc_id", "size", "text_crc32"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to a web archive that stores equal payloads once, then read back."""
    path = new_folder(spark, "archive")
    archive.write_archive(_table(spark, tables_dir, "pages"), path)
    return archive.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether base rules and likelihood ratio keep it."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.score_quality(documents, _table(spark, tables_dir, "labels")).drop("text")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is never learned from."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.train_languages(documents.where(~held_out))
    found = language.identify_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens; each piece as read from there."""
    with open(tokenizer_path()) as file:
        sequences = packing.pack_documents(_table(spark, tables_dir, "documents"), file.read(), end_id=1, capacity=4096)
    pieces = packing.unpacked(sequences)
    return pieces.select("length", "doc_id", "piece", "start", "ids_crc32", "sequence_id", "offset")


def token_store_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to a token store, then each looked up by its key and read back."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    path = new_folder(spark, "tokens")
    with open(tokenizer_path()) as file:
        token_store.write_token_store(documents, path, file.read(), end_id=2)
    copies = documents.groupBy("doc_id").count()
    keys = copies.select("doc_id", F.explode(F.sequence(F.lit(0), F.col("count").cast("int") - 1)).alias("copy"))
    places = token_store.locate(spark, path, keys)
    return token_store.read_documents(spark, path, places).select("doc_id", "start", "n_tokens", "ids_crc32")


def similar_document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class under exact Jaccard similarity of four-word shingles, 0.85 or more."""
    documents = _table(spark, tables_dir, "documents")
    return similarity_join.similar_documents(documents, similarity=85, size=4).drop("row_key")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a mixing model and under word frequencies.

    A fifth of the documents is held out: the models never learn from them.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = mixing_model.score_texts(_table(spark, tables_dir, "documents"), learn_from=~held_out)
    return scored.withColumn("held_out", ~F.col("learned")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def shared_conversation_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations as a trie of shared first turns.

    Each group of five ids is taken as branches of one conversation: up to eight of its
    first turns, then the branch's own.
    """
    conversations = _table(spark, tables_dir, "conversations")
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9
    ids = conversations.where("conv_id is not null").select("conv_id").distinct()
    plans = ids.select("conv_id", (F.col("conv_id") - F.col("conv_id") % 5).alias("base_id"), head.alias("head"))
    return prefix_trie.prefix_trie(conversations, plans)


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding: rows of other labels that score nearly as high as its own.

    Every seventh row is taken as mislabelled, with the next of the ten labels.
    """
    rows = multi_index.usable_vectors(_table(spark, tables_dir, "embeddings"))
    rows = rows.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return multi_index.hard_negatives(rows, F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page, without menus, adverts, comments and other furniture."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_text(pages).select("page_id", "url", "text", "n_chars")
