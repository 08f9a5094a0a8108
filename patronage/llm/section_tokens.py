"""Token counts of the sections of documents.

A document is encoded once as a whole.  Every token's span in the text follows
from the bytes it stands for, and is joined with the spans of the sections.  A
token across a boundary goes to the section that holds most of its bytes, to
the earlier one if two hold as many.
"""

from __future__ import annotations

import base64
import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.tokens import tokenizer_path
from patronage.llm.words import text_bytes

# Splits texts for the byte-level vocabularies: words with the space before them, numbers, other runs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The splitter remembers every character of a run of white space; longer runs are encoded in parts.
LONG_SPACE = re.compile(r"\s{100000}")


@functools.lru_cache(4)
def byte_encoder(file: str):
    """Encoder for a file of token ranks, and the number of bytes of each token."""
    import tiktoken

    with open(tokenizer_path(file), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding(file, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def token_ids(encoding, text: str) -> np.ndarray:
    """Ids of a text; white space is cut after every 100,000 characters in a row."""
    cuts = [0, *(m.end() for m in LONG_SPACE.finditer(text)), len(text)]
    return np.concatenate([encoding.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in zip(cuts, cuts[1:])])


def lines_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of a text's lines; a line keeps its line end."""
    ends = np.flatnonzero(data == 10) + 1
    ends = ends if len(ends) and ends[-1] == len(data) else np.r_[ends, len(data)]
    return np.r_[0, ends[:-1]], ends


def attribute(token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The section of each token, -1 outside all.  Sections are sorted and don't overlap; tokens leave no gaps."""
    token_starts = np.r_[0, token_ends[:-1]]
    first = np.searchsorted(ends, token_starts, "right")
    last = np.searchsorted(starts, token_ends, "left") - 1
    section = np.where(first <= last, first, -1)
    for k in np.flatnonzero(first < last):
        of = np.arange(first[k], last[k] + 1)
        section[k] = of[np.argmax(np.minimum(ends[of], token_ends[k]) - np.maximum(starts[of], token_starts[k]))]
    return section


def section_tokens(docs: DataFrame, sections=lines_of, tokenizer_file: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """Tokens per section of ``docs`` (doc_id, text).

    ``sections`` gives the starts and ends of a text's sections from its UTF-8
    bytes; by default they are its lines.  Returns doc_id, section (from 0; -1 for
    tokens outside all sections, if there are any), start, end and n_tokens.  An
    empty or null text has one empty line.  White space is cut after every 100,000
    characters in a row before it is encoded.  Rows with the same doc_id are counted
    apart; other columns are left out.
    """

    def work(batches):
        encoding, sizes = byte_encoder(tokenizer_file)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            out = []
            for k, text in enumerate(batch.column(1).to_pylist()):
                starts, ends = sections(data[offsets[k] : offsets[k + 1]])
                ids = token_ids(encoding, text or "")
                counts = np.bincount(attribute(np.cumsum(sizes[ids]), starts, ends) + 1, minlength=len(starts) + 1)
                rows = np.stack([np.full(len(counts), k), np.arange(-1, len(starts)), np.r_[0, starts], np.r_[0, ends], counts])
                out.append(rows if counts[0] else rows[:, 1:])
            if out:
                row, *columns = np.concatenate(out, 1)
                yield pa.record_batch([batch.column(0).take(pa.array(row)), *map(pa.array, columns)], ["doc_id", "section", "start", "end", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, section long, start long, end long, n_tokens long")


def line_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every line of every document."""
    return section_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
