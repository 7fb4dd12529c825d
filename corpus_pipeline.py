"""Prepare a corpus for training: documents in, packed token sequences out.

Each stage works on all documents that the one before it kept, and its result is written as
Parquet before the next one starts, so a lost executor costs no finished stage.

    run(spark, "s3a://bucket/tables")    # the folder with documents.parquet
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import language, mixing, packing, simhash
from sensorflow.llm.queries import END_ID, MIX_SHARE, MOST_REPEATS, SEQUENCE_TOKENS, SOURCE_WEIGHTS
from sensorflow.llm.stored import stored
from sensorflow.session import prepare
from sensorflow.sources.tables import read_table

#: Below this mean probability no language stands out from the others.
MIN_LANGUAGE_SCORE = 0.4
#: Documents that one task packs with all their token ids: about 10 MB.
GROUP_DOCUMENTS = 2048


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones have; texts without letters go."""
    named = language.identify(docs, language.train(docs))
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return named.where(known).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights want them: not at all, once or repeatedly."""
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4096."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path, SEQUENCE_TOKENS, END_ID)
    return packing.pack(pieces, docs.count(), SEQUENCE_TOKENS, GROUP_DOCUMENTS)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(prepare(spark), sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
