"""Find benchmark passages in training documents with an FM-index per shard of documents.

Texts are sequences of words.  A benchmark item's phrases are its windows of 13
words; an item with fewer words is one phrase.  Each shard of documents gets an
index: the Burrows-Wheeler transform of its words in a wavelet tree.  All phrases
are searched backwards at once, and occurrences are located from a sample of
suffix positions.  Words that no phrase holds only separate; between them, runs
shorter than the shortest phrase can't hold one and stay out of the index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.words import WORD_BYTES, find_words, small_batches

FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order, by prefix doubling."""
    n, step = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
    while True:
        following = np.zeros(n, np.int64)
        following[: max(0, n - step)] = rank[step:]
        key = rank * (n + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.r_[True, key[order][1:] != key[order][:-1]]
        rank[order] = np.cumsum(new)
        if new.all():
            return order
        step *= 2


class WaveletTree:
    """Counts of a symbol before a position; one bit vector per level, zeros sorted before ones."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            ones = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, len(ones) - int(ones.sum()), np.r_[0, np.cumsum(ones)]))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        start = np.zeros_like(before)
        for shift, zeros, ones in self.levels:
            one = symbol >> shift & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            before = np.where(one, zeros + ones[before], before - ones[before])
        return before - start


class FMIndex:
    def __init__(self, text: np.ndarray, n_symbols: int, sample: int = 8):
        order = suffix_order(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last, max(1, int(n_symbols).bit_length()))
        self.smaller = np.r_[0, np.cumsum(np.bincount(text, minlength=n_symbols + 1))]
        self.position = np.where(order % sample == 0, order, -1)  # the others are found from these

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last+1 row of the suffixes that start with each phrase (rows of ``phrases``, filled from the right)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        live = np.arange(len(phrases))
        for k in range(phrases.shape[1]):
            live = live[(lengths[live] > k) & (high[live] > low[live])]
            symbol = phrases[live, phrases.shape[1] - 1 - k]
            low[live] = self.smaller[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.tree.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, stepping back word by word to a sampled one."""
        rows, steps, out = rows.copy(), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        while len(open_):
            at = self.position[rows[open_]]
            out[open_[at >= 0]] = (at + steps[open_])[at >= 0]
            open_ = open_[at < 0]
            symbol = self.last[rows[open_]]
            rows[open_] = self.smaller[symbol] + self.tree.rank(symbol, rows[open_])
            steps[open_] += 1
        return out


@dataclass
class Phrases:
    words: np.ndarray  # sorted hashes of all words; symbol k + 1 is words[k]
    symbols: np.ndarray  # a phrase per row, filled from the right
    lengths: np.ndarray
    items: list[list[str]]  # the items that hold each phrase

    def __post_init__(self):
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.words & np.uint64((1 << 20) - 1)] = True

    def symbols_of(self, hashes: np.ndarray) -> np.ndarray:
        """A symbol per word, 0 for words in no phrase."""
        out = np.zeros(len(hashes), np.int64)
        hit = np.flatnonzero(self.maybe[hashes & np.uint64((1 << 20) - 1)])
        if len(hit):
            at = np.minimum(np.searchsorted(self.words, hashes[hit]), len(self.words) - 1)
            out[hit] = np.where(self.words[at] == hashes[hit], at + 1, 0)
        return out


def make_phrases(ids: list[str], texts: list[str | None], window: int = 13) -> Phrases:
    words = find_words(pa.array(texts, pa.string()), WORD_BYTES)
    known, symbol = np.unique(words.hashes(), return_inverse=True)
    items: dict[tuple[int, ...], set[str]] = {}
    for item, a, b in zip(ids, words.first.tolist(), words.first[1:].tolist()):
        of = (symbol[a:b] + 1).tolist()
        for at in range(max(1, len(of) - window + 1) if of else 0):
            items.setdefault(tuple(of[at : at + window]), set()).add(item)
    rows = np.zeros((len(items), window), np.int64)
    for row, phrase in zip(rows, items):
        row[window - len(phrase) :] = phrase
    return Phrases(known, rows, np.array([len(p) for p in items], np.int64), [sorted(x) for x in items.values()])


def find_phrases(symbols: np.ndarray, text_of: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrase and first word of every occurrence in a shard whose words are ``symbols``."""
    none = np.zeros(0, np.int64)
    if not len(symbols) or not len(phrases.lengths):
        return none, none
    run = np.cumsum(np.r_[True, (text_of[1:] != text_of[:-1]) | (symbols[1:] == 0) | (symbols[:-1] == 0)])
    kept = np.flatnonzero((symbols > 0) & (np.bincount(run)[run] >= phrases.lengths.min()))
    if not len(kept):
        return none, none
    # in the index, 0 ends the text, 1 separates runs and words have their symbols plus 1
    gap = np.cumsum(np.r_[0, run[kept][1:] != run[kept][:-1]])
    text, word = np.ones(len(kept) + gap[-1] + 1, np.int64), np.zeros(len(kept) + gap[-1] + 1, np.int64)
    text[np.arange(len(kept)) + gap], word[np.arange(len(kept)) + gap] = symbols[kept] + 1, kept
    text[-1] = 0
    index = FMIndex(text, len(phrases.words) + 1)
    low, high = index.search(phrases.symbols + 1, phrases.lengths)
    times = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(times)), times)
    rows = np.arange(len(phrase)) - np.repeat(np.cumsum(times) - times, times) + low[phrase]
    return phrase, word[index.locate(rows)]


def mark_benchmarks(docs: DataFrame, benchmark: DataFrame, window: int = 13, most_benchmark_bytes: int = 1 << 26) -> DataFrame:
    """Add n_words, n_hit, items and spans to ``docs`` (any columns, text among them).

    ``benchmark`` (item_id, text) goes to every task, hence its bound; more is an
    error, to be split by the caller.  ``n_hit`` counts the words inside any
    occurrence, ``items`` are the ids of the items found, as sorted strings,
    ``spans`` the merged occurrences as byte offsets into the UTF-8 text.  A text
    that is null or holds no word has none of them; items without words or id are
    never found.  Columns of ``docs`` with the new names are replaced.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > most_benchmark_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text, more than {most_benchmark_bytes}")
    rows = benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), "text").collect()
    shared = docs.sparkSession.sparkContext.broadcast(make_phrases([r[0] for r in rows], [r[1] for r in rows], window))

    def work(batches):
        phrases = shared.value
        for batch in small_batches(batches, "text", 4 << 20):
            words = find_words(batch.column("text"), WORD_BYTES)
            text_of = words.text_of
            phrase, first = find_phrases(phrases.symbols_of(words.hashes()), text_of, phrases)
            items: list[set[str]] = [set() for _ in range(batch.num_rows)]
            if len(phrase):
                for text, k in np.unique(np.stack([text_of[first], phrase], 1), axis=0).tolist():
                    items[text].update(phrases.items[k])
            cover = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(cover, first, 1)
            np.add.at(cover, first + phrases.lengths[phrase], -1)
            inside = np.cumsum(cover)[:-1] > 0
            starts = inside & np.r_[True, ~inside[:-1] | (text_of[1:] != text_of[:-1])][: len(inside)]
            ends = inside & np.r_[~inside[1:] | (text_of[1:] != text_of[:-1]), True][-len(inside) or len(inside) :][: len(inside)]
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for a, b in zip(np.flatnonzero(starts).tolist(), np.flatnonzero(ends).tolist()):
                base = words.offsets[text_of[a]]
                spans[text_of[a]].append({"start": int(words.start[a] - base), "end": int(words.end[b] - base)})
            hits = np.diff(np.r_[0, np.cumsum(inside)][words.first])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            new = [pa.array(words.counts, pa.int64()), pa.array(hits, pa.int64()),
                   pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(spans, kind)]
            yield pa.record_batch([*batch.columns, *new], [*batch.schema.names, "n_words", "n_hit", "items", "spans"])

    docs = docs.drop("n_words", "n_hit", "items", "spans")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(work, f"{schema}, {FOUND}")


def is_contaminated():
    """At least one word in twenty lies inside a benchmark phrase."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    found = mark_benchmarks(docs.select("doc_id", "text"), benchmark)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"), "spans")
