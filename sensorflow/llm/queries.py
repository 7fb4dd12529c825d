"""Queries that apply the operators to whole tables of a folder.

Each takes ``(spark, folder)``, where ``folder`` holds ``<name>.parquet`` tables of documents,
web pages, conversations and embeddings, and returns one row for each input row or result.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm import chat, divergence, language, licenses, mixing, neighbours, notices, packing, secrets, sharding, simhash, topk, urls, whitening
from sensorflow.session import prepare
from sensorflow.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
SHARDS = 24
COMPONENTS = 4
NEIGHBOURS = 20
#: Weights of the sources in turn, the share of all words wanted, and the most repeats of a text.
SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS = (5, 2, 1), 1.5, 2

#: Host, beginning of the path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

SOURCE_DIVERGENCE_SQL = Path(__file__).with_name("source_divergence.sql").read_text(encoding="utf-8")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network trained on two thirds of the labelled ones.

    ``held_out`` marks the third that played no part in training, for measuring accuracy.
    """
    docs = read_table(prepare(spark), folder, "documents")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3))
    model = language.train(docs.where(fold != 1))
    named = language.identify(docs.select("doc_id", "text"), model)
    return named.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by rules for its host and path."""
    pages = read_table(prepare(spark), folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in a document, with its place and wording."""
    return licenses.scan_licenses(read_table(prepare(spark), folder, "documents").select("doc_id", "text"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that documents name in a short notice, with place and wording."""
    return notices.find_notices(read_table(prepare(spark), folder, "documents"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens.

    ``tokenizers`` is the folder of tokenizer files, by default the one in ``TOKENIZER_DIR``.
    """
    docs = read_table(prepare(spark), folder, "documents").select("doc_id", "text")
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path, SEQUENCE_TOKENS, END_ID)
    slim = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(slim, docs.count(), SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def training_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted for training, and what can be read back from the format.

    Each conversation is a tree with one branch: its rows by turn (nulls first, then by role and
    text), each replying to the one before.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order)
    messages = conversations.select(
        F.col("conv_id").alias("tree"), number.alias("message"), (number - 1).alias("parent"), "role", "text", F.lit(0).alias("score")
    )
    formatted = chat.format_reply_trees(messages)
    turns = F.transform(chat.read_turns(F.col("conversation")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = chat.read_loss_text(F.col("conversation"), F.col("loss_spans"))
    return (
        formatted.withColumn("read", turns)
        .withColumn("learned", learned)
        .select(
            F.col("tree").alias("conv_id"),
            F.size("read").cast("long").alias("n_turns"),
            F.sha2(F.array_join("read", ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("conversation").cast("long").alias("formatted_chars"),
        )
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible shuffle of all documents into 24 shards of equal row counts."""
    sharded = sharding.shard(read_table(prepare(spark), folder, "documents"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def highest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding the 20 others with the highest integer scores, exactly."""
    vectors = read_table(prepare(spark), folder, "embeddings")
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0, NEIGHBOURS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of sources with target weights."""
    docs = read_table(prepare(spark), folder, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix(docs, SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding about the 20 others with the largest inner products."""
    vectors = read_table(prepare(spark), folder, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, NEIGHBOURS)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    docs = read_table(prepare(spark), folder, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, keys or tokens.

    ``spans`` lists all of them as ``kind:start:end``. Assigned passwords, access keys and long
    hexadecimal numbers are also counted, and ``base_sha256`` is a digest of their places.
    """
    docs = read_table(prepare(spark), folder, "documents").select("doc_id", "text")
    base = ("assign", "access", "hex")

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return secrets.find_secrets(docs).select(
        "doc_id",
        *[F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding, one row each.

    ``n`` is the number of distinct vectors that the components come from, ``explained`` the
    component's share of all variance, and ``identity_error`` how far the whitened vectors are
    from uncorrelated components of variance one.
    """
    vectors = read_table(prepare(spark), folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors, COMPONENTS)
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return (
        whitening.whiten(vectors, model)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.rows).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("place")).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart by their words, and what marks each one."""
    return divergence.divergence(read_table(prepare(spark), folder, "documents"))
