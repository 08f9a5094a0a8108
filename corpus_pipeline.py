"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, and its result is written before the
next one starts: language identification and toxicity drop the documents they
reject, of every group of near duplicates one stays, documents with benchmark
passages go, and the rest is packed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.decontaminate import is_contaminated, mark_benchmarks
from patronage.llm.language import identify_language, learn_languages, margin_of
from patronage.llm.near_text import near_duplicates
from patronage.llm.packing import pack_documents
from patronage.llm.toxicity import learn_toxicity, score_toxicity
from patronage.operators.stored import stored
from patronage.session import run_folder


def kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """Rows of ``docs`` for which ``condition`` holds on what ``judge`` adds to doc_id and text.

    The other columns are set aside meanwhile, so none is lost to a new one of the same name.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    aside = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in others) if others else F.lit(0)).alias("set_aside"))
    return judge(aside).where(condition).select(*(F.col(f"set_aside.`{c}`") if c in others else c for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear, by dictionaries of those whose ``lang`` is given.

    Texts that are null or hold no letter go.  Repeated rows are judged alike;
    without any ``lang`` nothing stays.
    """
    dictionaries = learn_languages(docs)

    def judge(rows: DataFrame) -> DataFrame:
        # written once, since the margin is learned from the predictions it then judges
        found = stored(identify_language(rows, dictionaries), run_folder(spark, "known_language"), "predictions")
        return found.where(F.col("score") >= margin_of(found, F.col("set_aside.lang")))

    return kept(docs, judge, "accepted")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below 0.3, learned from the table ``labels``.

    Null texts are judged like empty ones, repeated rows alike.  Without toxic
    labels everything stays.
    """
    field = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return kept(docs, lambda rows: score_toxicity(rows, field), "toxicity < 0.3")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Documents without words, null texts among them, are nobody's duplicates and stay.  Rows
    with the same doc_id share their fate, so repeated rows stay repeated.
    """
    groups = near_duplicates(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in passages of the table ``benchmark``.  Null and empty texts stay."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return kept(docs, lambda rows: mark_benchmarks(rows, benchmark).withColumn("contaminated", is_contaminated()), "not contaminated")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in the training sequences.  A null text is an empty one; repeated rows have places of their own."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is a table in the shared folder."""
    folder, docs = run_folder(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), folder, f"{number}-{name.replace(' ', '-')}")
    return docs
