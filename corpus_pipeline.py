"""From raw documents to token ids: clean, deduplicate, decontaminate, redact and encode.

``run`` applies the stages to the ``documents`` table of a folder.  Every
stage takes the documents that the one before kept and returns them with the
same columns; the last adds their token ids in place of the text.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.byte_pairs import RANKS_FILE, encode_texts
from kestrel.llm.decontamination import find_contamination
from kestrel.llm.line_cleaning import judge_lines
from kestrel.llm.ngram_join import near_duplicates
from kestrel.llm.personal_data import find_personal_data
from kestrel.session import ScratchTables, broadcast_or_merge
from kestrel.sources.tables import load_table


def _packed(docs: DataFrame) -> DataFrame:
    """All columns but the text in one, beside id and text, so that no column of an operator can clash with them."""
    return docs.select(F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("document"), "doc_id", "text")


def _unpacked(packed: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` again, with the text (and its length) taken from another column if given."""
    changed = {"text": F.col(text)}
    if text != "text":
        changed["n_chars"] = F.char_length(text).cast(dict(docs.dtypes).get("n_chars", "long"))
    return packed.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove bad lines, and documents that are too short, repetitive or mostly bad lines."""
    return _unpacked(judge_lines(_packed(docs), keep=["document"]).where("kept"), docs, "cleaned_text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows with the same id one stays; rows without an id cannot be told apart and all stay.
    """
    scratch = ScratchTables(spark, "near-duplicates")
    found = scratch.store(near_duplicates(docs), "components").where("doc_id is not null")
    dropped = found.where("doc_id <> component_id").select("doc_id").distinct()
    again = broadcast_or_merge(scratch.store(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids"))
    kept = docs.join(broadcast_or_merge(dropped), "doc_id", "left_anti")
    once = kept.join(again, "doc_id", "left_anti")
    return once.unionByName(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*[f"`{c}`" for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a test question or answer.

    Shorter answers, such as a single name, also stand in documents that never saw the test.
    """
    benchmark = load_table(spark, tables_dir, "benchmark")
    found = find_contamination(_packed(docs), benchmark, keep=["document", "text"], short_items=False)
    return _unpacked(found.where("size(item_ids) = 0"), docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets by the name of their kind."""
    return _unpacked(find_personal_data(_packed(docs), keep=["document"]), docs, "redacted_text")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with its other columns but without the text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        rank_lines = file.read()
    return encode_texts(docs, rank_lines, keep=[c for c in docs.columns if c != "text"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages; each result is stored before the next stage reads it."""
    scratch = ScratchTables(spark, "corpus")
    docs, before = load_table(spark, tables_dir, "documents"), ()
    for name, stage in STAGES[:-1]:
        table = name.replace(" ", "-")
        docs = scratch.store(stage(spark, docs, tables_dir), table)
        scratch.drop(*before) if before else None
        before = (table,)
    return STAGES[-1][1](spark, docs, tables_dir)
