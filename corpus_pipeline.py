"""Preparing a document collection for language-model training.

Each stage takes the session, the documents the stage before kept, and the
folder of the other tables, and returns a DataFrame. ``run`` writes each
stage's result to the shared folder and reads it for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.language import UNKNOWN, labelled_samples, recognise_language
from meterflow.llm.leaks import find_leaks
from meterflow.llm.near_copies import without_near_copies
from meterflow.llm.repeats import cut_repeats
from meterflow.llm.storage import documents, stored
from meterflow.llm.word_bpe import TOKENIZER_FILE, encode_documents
from meterflow.session import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts in no recognisable language: null, or without a letter.

    This needs no labelled text: without any, all texts with a letter stay.
    """
    samples = labelled_samples(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = recognise_language(docs, samples)
    return found.where(F.col("lang_pred") != UNKNOWN).select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 200 bytes or more that other places repeat, in whole characters.

    Documents with nothing but white space left go.
    """
    text = F.decode("kept", "UTF-8")
    rows = cut_repeats(docs, whole_characters=True).where(F.size("spans") >= 0)
    columns = {"text": text, "n_chars": F.length(text).cast("long")}
    out = rows.select(*[columns[c].alias(c) if c in columns else F.col(f"doc.`{c}`") for c in docs.columns])
    return out.where(F.trim(F.col("text"), F.lit(" \t\n\x0b\f\r")) != "")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return find_leaks(docs, read_table(spark, root, "benchmark")).where(F.size("matches") == 0).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, with the text they decode to."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return encoded.select("doc.doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table under ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
