"""Language identification by compression.

Each language is a zstandard dictionary of raw text.  A text is encoded with
every dictionary; the language whose dictionary gives the fewest bytes is
predicted, and the prediction is rejected when the runner-up comes too close.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators.stored import stored
from patronage.session import run_folder

UNDETERMINED = "und"
DECISION = "lang_pred string, score double, accepted boolean"

# Digits, punctuation and line ends say little about a language: all become spaces.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
# Bytes encoded at a time, so that the dictionary stays within reach in long texts.
CHUNK = 16384


def plain(text: str) -> bytes:
    return b" %b " % b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())


def compressors(dictionaries: list[bytes]) -> list:
    import zstandard as zs

    # lazy matching from 4 bytes on, with tables that stay in a core's cache
    how = zs.ZstdCompressionParameters(window_log=16, hash_log=14, chain_log=14, search_log=2, min_match=4,
                                       strategy=zs.STRATEGY_LAZY, write_content_size=False, write_dict_id=False)
    made = []
    for content in dictionaries:
        data = zs.ZstdCompressionDict(content, dict_type=zs.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=how)
        made.append(zs.ZstdCompressor(dict_data=data, compression_params=how))
    return made


def encoded_sizes(text: bytes, by: list) -> np.ndarray:
    parts = [text[at : at + CHUNK] for at in range(0, len(text), CHUNK)]
    return np.array([sum(len(c.compress(p)) for p in parts) for c in by], np.int64)


def learn_languages(labelled: DataFrame, rows: int = 128, dictionary_bytes: int = 32768) -> dict[str, bytes]:
    """A dictionary per language, most frequent language first.

    ``labelled`` has doc_id, text and lang.  ``rows`` texts of each language, the
    first by a hash of doc_id, fill its dictionary in equal shares; no more is
    read for learning or sent to the driver.  Rows with a null are left out.
    """
    known = labelled.where("lang is not null and text is not null and doc_id is not null")
    counts = known.groupBy("lang").count().collect()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= rows)
    # at most `rows` ids per language
    texts = known.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    parts: dict[str, list[bytes]] = {}
    for r in texts.select("lang", F.left("text", F.lit(dictionary_bytes)).alias("text")).orderBy("doc_id").collect():
        parts.setdefault(r["lang"], []).append(plain(r["text"]))
    out = {}
    for row in sorted(counts, key=lambda r: (-r["count"], r["lang"])):
        found = parts.get(row["lang"], [])
        if found:
            share = dictionary_bytes // len(found)
            out[row["lang"]] = b"".join(part[:share] for part in found)
    return out


def margin_of(identified: DataFrame, lang: Column, lost: float = 0.005) -> float:
    """The margin below which a prediction is better rejected.

    Of the right predictions the share ``lost`` has smaller margins; most wrong
    ones do.  ``identified`` is what ``identify_language`` returns; all its rows whose
    language ``lang`` is known count.
    """
    right = identified.where((lang == F.col("lang_pred")) & F.col("accepted") & F.col("doc_id").isNotNull())
    return right.agg(F.percentile_approx("score", lost, 10_000)).first()[0] or 0.0


def learn_margin(labelled: DataFrame, dictionaries: dict[str, bytes], lost: float = 0.005) -> float:
    """``margin_of`` all of ``labelled``, which is as for ``learn_languages``."""
    return margin_of(identify_language(labelled.select("doc_id", "text", "lang"), dictionaries), F.col("lang"), lost)


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.0) -> DataFrame:
    """Add lang_pred, score and accepted to ``docs`` (any columns, text among them).

    ``score`` is the share by which the best encoding is shorter than the next
    one; below ``least_margin`` the text is not accepted.  Equal sizes go to the
    language with more labelled rows.  Texts that are null or hold no letter are
    "und", score 0, not accepted.  Columns of ``docs`` with the new names are replaced.
    """
    names = list(dictionaries)
    contents = docs.sparkSession.sparkContext.broadcast([dictionaries[k] for k in names])

    def judge(text: str | None, by: list) -> tuple[str, float, bool]:
        if not names or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        sizes = encoded_sizes(plain(text), by)
        best = int(np.argmin(sizes))
        if len(sizes) == 1:
            return names[0], 1.0, True
        margin = 1 - float(sizes[best]) / float(np.partition(sizes, 1)[1])
        return names[best], margin, margin >= least_margin

    def work(batches):
        by = compressors(contents.value)
        for batch in batches:
            found = [judge(t, by) for t in batch.column(text_at).to_pylist()]
            columns = list(zip(*found)) if found else [(), (), ()]
            new = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.record_batch([*batch.columns, *new], [*batch.schema.names, "lang_pred", "score", "accepted"])

    docs = docs.drop("lang_pred", "score", "accepted")
    text_at = docs.columns.index("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(work, f"{schema}, {DECISION}")


def held_out(key: Column) -> Column:
    """A quarter of all keys, never used for learning."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language from dictionaries of three quarters of the labelled ones."""
    docs, held = spark.read.parquet(f"{sf_dir}/documents.parquet"), held_out(F.col("doc_id"))
    found = identify_language(docs.select("doc_id", "text", "lang"), learn_languages(docs.where(~held))).drop("text")
    # written once, since the margin is learned from the predictions it then judges
    found = stored(found, run_folder(spark, "document_languages"), "predictions")
    margin = margin_of(found.where(~held), F.col("lang"))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", (F.col("accepted") & (F.col("score") >= margin)).alias("accepted"))
