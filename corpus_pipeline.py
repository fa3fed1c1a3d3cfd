"""From raw documents to packed training windows, stage by stage.

Each stage takes the documents that the stage before it kept and returns
documents with the same columns; the last returns the packed pieces with their
tokens. Between stages the rows are written as Parquet and read again, so a lost
executor never costs more than the stage that is running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.decontamination import find_passages, remove_passages
from eventide.llm.near_duplicates import near_duplicates, numbered
from eventide.llm.packing import pack
from eventide.llm.personal_data import find_personal_data
from eventide.llm.quality_rules import judge
from eventide.session import new_work_dir
from eventide.sources.tables import table_path


def _apart(docs: DataFrame) -> DataFrame:
    """The text beside all other columns in one, where no column that an operator adds can replace them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.struct(F.lit(0).alias("text"), *others).alias("document"), "text")


def _together(rows: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """Undo ``_apart``, with the text from column ``text``; ``n_chars`` stays in step with it."""
    columns = {c: F.col(f"document.`{c}`") for c in docs.columns} | {"text": F.col(text)}
    if "n_chars" in columns:
        same = F.length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col(text).isNotNull(), same).otherwise(columns["n_chars"])
    return rows.select(*[value.alias(c) for c, value in columns.items()])


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules.

    Null, empty and very short texts fail; long texts are measured whole. Repeated rows
    are judged alike, and all columns are kept as they are.
    """
    return _together(judge(_apart(docs)).where("kept"), docs)


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id.

    Rows that repeat an id or have none are documents of their own. Texts without words are
    all kept. All columns are kept as they are.
    """
    rows = numbered(_apart(docs).withColumn("doc_id", F.col("document.doc_id")))
    copies = near_duplicates(rows, "row").where("not kept").select("row")
    return _together(rows.join(copies, "row", "left_anti"), docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the documents; one of which no word is left goes.

    Null and empty texts stay. Repeated rows are cut alike; columns other than the text and its length are kept as they are.
    """
    found = find_passages(_apart(docs), spark.read.parquet(table_path(sf_dir, "benchmark")))
    return _together(remove_passages(found), docs)


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place.

    Null and empty texts stay. Repeated rows are masked alike; columns other than the text and its length are kept as they are.
    """
    return _together(find_personal_data(_apart(docs)), docs, "personal.masked")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents into training windows at their source mixture.

    A null or empty text is one end token. Repeated rows are packed each, long texts in pieces; the result has the columns of ``pack``.
    """
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicated),
    ("benchmark decontamination", decontaminated),
    ("personal data", masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
