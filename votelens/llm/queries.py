"""One job per operator over the stored tables, and what each returns.

Every job takes ``(spark, data_dir)``, reads ``documents``, ``labels``,
``benchmark`` or ``embeddings`` there as a whole, and returns a DataFrame.
"""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votelens.llm import byte_pairs, toxicity
from votelens.llm.language_codes import identify
from votelens.llm.lexical_search import index_texts, search_texts
from votelens.llm.pseudonyms import pseudonymise
from votelens.llm.shingle_join import jaccard_groups
from votelens.llm.source_mix import letter_share, mix_sources, word_count
from votelens.llm.text_likelihood import score_texts
from votelens.llm.token_counts import count_tokens
from votelens.llm.uniform_shards import shuffle_into_shards
from votelens.llm.vector_links import near_duplicates
from votelens.llm.vector_search import nearest
from votelens.operators.joins import broadcast_if_small
from votelens.sources.stages import checkpoint_root, write_version

SHARDS = 40
CONTEXT_TOKENS = 512
KEY_SETTING = "votelens.pseudonym.key"
PSEUDONYM_KEY = "votelens-demo-key"  # of local sessions that set none


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(count: int) -> Column:
    """A fixed number from 0 to count - 1 per document, by which data are held out; 0 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % count, F.lit(0))


def ranks_file() -> str:
    """The vocabulary used for training shards, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def counted_tokenizer() -> str:
    """The tokenizer whose context length documents have to fit into, as JSON text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret key ``votelens.pseudonym.key``.

    On a cluster a session without one gets a random key and keeps it, so values stay linked across its
    jobs; only local sessions use the substitute, which anybody can read.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key and not spark.sparkContext.master.startswith("local"):
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key or PSEUDONYM_KEY


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``; learned without the held-out quarter."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").filter((fold(4) != 2) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    # The fit reads the labelled texts several times, so only they are joined and stored.
    labelled = documents.join(broadcast_if_small(labels, 2_000_000), "doc_id").select("text", "toxic")
    path = write_version(labelled, f"{checkpoint_root(spark)}/votelens-toxicity/{uuid.uuid4().hex}")
    model = toxicity.fit(spark.read.parquet(path))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of one label: ``vec_id, n_links, component_id, kept``."""
    return near_duplicates(_table(spark, data_dir, "embeddings"), cosine=0.93)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, and that of a word-frequency model; a seventh is held out."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return score_texts(documents, fold(7) != 2).withColumn("held_out", fold(7) == 2)


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the personal data in their texts replaced by pseudonyms."""
    return pseudonymise(_table(spark, data_dir, "documents"), pseudonym_key(spark))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniformly random place in 40 equally long shards for every document."""
    dealt = shuffle_into_shards(_table(spark, data_dir, "documents"), SHARDS)
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)) + 16
    return dealt.select(
        "row.doc_id", size.cast("long").alias("size"), F.crc32(F.coalesce("row.text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest others of every hundredth embedding: ``query_id, rank, vec_id, score``."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest(vectors, F.col("vec_id") % 100 == 0, count=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score, ambiguous``; a fifth is held out."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify(documents, learn_from=fold(5) != 0)
    return found.select("row.doc_id", "lang_pred", "score", "ambiguous").withColumn("held_out", fold(5) == 0)


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by nine tenths: ``doc_id, n_shingles, component_id``."""
    return jaccard_groups(_table(spark, data_dir, "documents"), width=3, percent=90)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes: ``doc_id, size, source_size, target, taken``."""
    checkpoint_root(spark)
    documents = _table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("words"), letter_share("text").alias("quality")).checkpoint()
    return mix_sources(documents, F.col("words"), F.col("quality")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = byte_pairs.encode_texts(_table(spark, data_dir, "documents"), ranks_file())
    return byte_pairs.decode_ids(encoded, ranks_file()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def searched_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty best documents for every benchmark item: ``item_id, rank, doc_id, score``."""
    return search_texts(index_texts(_table(spark, data_dir, "documents")), _table(spark, data_dir, "benchmark"), count=50)


def counted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than the model's context."""
    counts = count_tokens(_table(spark, data_dir, "documents"), counted_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
