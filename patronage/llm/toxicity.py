"""Toxic spans and document scores by a linear-chain conditional random field.

The field has two states per word, clean and toxic.  Its chains are the lines of
a text, a line of more than 64 words being several chains.  A word's features
are the word and its first 4, 5 and 6 bytes, so inflected forms share weights.
Forward-backward marginals give the toxic words; their sum and maximum over the
whole text give the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.language import held_out
from patronage.llm.words import WORD_BYTES, Words, find_words, mix, small_batches
from patronage.operators.stored import stored
from patronage.session import run_folder

CHAIN = 64
STEMS = (4, 5, 6)
SPANS = "array<struct<start:int,end:int>>"


def word_features(words: Words) -> np.ndarray:
    """A row per word: hashes of the word and its stems; a word shorter than a stem repeats its own hash."""
    whole, kinds = words.hashes(), []
    for k, length in enumerate(STEMS):
        end = np.minimum(words.start + length, words.end)
        stem = Words(words.data, words.offsets, words.start, end, words.first).hashes()
        kinds.append(np.where(end < words.end, mix(stem + np.uint64(k + 1)), whole))
    return np.stack([whole, *kinds], 1)


def chains(words: Words) -> np.ndarray:
    """The number of each word's chain; numbers ascend."""
    lines = np.cumsum(words.data == 10)[words.start] if len(words.start) else np.zeros(0, np.int64)
    new = np.ones(len(words.start), bool)
    text = words.text_of
    new[1:] = (lines[1:] != lines[:-1]) | (text[1:] != text[:-1])
    line = np.cumsum(new) - 1
    place = np.arange(len(new)) - np.flatnonzero(new)[line] if len(new) else line
    return np.cumsum(new | (place % CHAIN == 0)) - 1


@dataclass
class Field:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray  # log-odds of the toxic state for each feature
    bias: float
    moves: np.ndarray  # 2 x 2 log potentials, from state to state
    document: np.ndarray  # log-odds of a toxic document: constant, log of expected toxic words, largest marginal

    def __post_init__(self):
        # a table of low hash bits settles nearly all words, which have no known feature
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.features & np.uint64((1 << 20) - 1)] = True

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        out = np.full(len(features), self.bias)
        if len(self.features):
            for column in features.T:
                hit = np.flatnonzero(self.maybe[column & np.uint64((1 << 20) - 1)])
                at = np.minimum(np.searchsorted(self.features, column[hit]), len(self.features) - 1)
                same = self.features[at] == column[hit]
                out[hit[same]] += self.weights[at[same]]
        return out


def marginals(odds: np.ndarray, filled: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of ``filled`` words, one a row of ``odds``.

    Returns each word's probability of the toxic state and the expected number
    of moves between states, over all chains.
    """
    n, length = odds.shape
    there = np.arange(length)[:, None] < filled
    toxic = np.exp(np.clip(odds.T, -30, 30))
    (cc, ct), (tc, tt) = np.exp(moves)
    # before[t]: odds-free weights of clean and toxic given the words up to t; after[t]: given the words behind t
    before, after = np.ones((2, length, n)), np.ones((2, length, n))
    before[1, 0] = toxic[0]
    for t in range(1, length):
        clean, bad = before[0, t - 1], before[1, t - 1]
        now_clean, now_bad = clean * cc + bad * tc, (clean * ct + bad * tt) * toxic[t]
        total = now_clean + now_bad
        before[0, t], before[1, t] = now_clean / total, now_bad / total
    for t in range(length - 2, -1, -1):
        clean, bad = after[0, t + 1], after[1, t + 1] * toxic[t + 1]
        then_clean, then_bad = cc * clean + ct * bad, tc * clean + tt * bad
        total = then_clean + then_bad
        after[0, t] = np.where(there[t + 1], then_clean / total, 1)
        after[1, t] = np.where(there[t + 1], then_bad / total, 1)
    clean, bad = before * after
    found = bad / (clean + bad) * there
    to = after[0, 1:], after[1, 1:] * toxic[1:]
    pairs = [before[a, :-1] * m * to[b] for a, b, m in ((0, 0, cc), (0, 1, ct), (1, 0, tc), (1, 1, tt))]
    total = sum(pairs)
    return found.T, np.array([(p / total)[there[1:]].sum() for p in pairs]).reshape(2, 2)


def in_rows(values: np.ndarray, chain: np.ndarray, fill: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay words out with a chain a row; also the number of words per row and each word's column."""
    first = np.flatnonzero(np.r_[True, chain[1:] != chain[:-1]])
    filled = np.diff(np.r_[first, len(chain)])
    row = np.repeat(np.arange(len(first)), filled)
    column = np.arange(len(chain)) - first[row]
    out = np.full((len(first), int(filled.max())), fill)
    out[row, column] = values
    return out, filled, (row, column)


def word_marginals(odds: np.ndarray, chain: np.ndarray, field: Field) -> np.ndarray:
    """Toxic probability of every word.  Chains without a known feature differ in length only and share one result."""
    if not len(odds):
        return odds
    known = np.zeros(chain[-1] + 1, bool)
    known[chain[odds != field.bias]] = True
    size = np.bincount(chain)
    out = np.zeros(len(odds))
    first = np.r_[0, np.cumsum(size)[:-1]]
    lengths = np.unique(size)
    table = np.zeros((CHAIN + 1, CHAIN))
    table[lengths, : lengths.max()] = marginals(np.full((len(lengths), lengths.max()), field.bias), lengths, field.moves)[0]
    plain = ~known[chain]
    out[plain] = table[size[chain[plain]], np.arange(len(odds))[plain] - first[chain[plain]]]
    if not plain.all():
        rows, filled, at = in_rows(odds[~plain], chain[~plain])
        out[~plain] = marginals(rows, filled, field.moves)[0][at]
    return out


def telling_features(features: np.ndarray, toxic: np.ndarray, clean: np.ndarray, toxic_texts: int, clean_texts: int) -> np.ndarray:
    """Features that mark toxic texts beyond chance and hardly occur in clean ones.

    ``toxic`` and ``clean`` count the texts of either kind that hold each feature.
    """
    share = toxic_texts / max(1, toxic_texts + clean_texts)
    beyond_chance = toxic * -np.log(max(share, 1e-9)) > np.log(20 * max(1, len(features)))
    return np.sort(features[beyond_chance & (clean * toxic_texts <= 0.02 * toxic * clean_texts)])


def least_pairs(words: np.ndarray, n: int = 4) -> list[int]:
    """The least word pair of a text in each of ``n`` random orders; near copies have one in common almost surely."""
    pairs = mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) > 1 else words
    return [int(mix(pairs + np.uint64(k)).min().view(np.int64)) for k in range(n)] if len(pairs) else []


def without_near_copies(sample: DataFrame) -> list[int]:
    """Toxic rows of ``sample`` (row, text, toxic); near copies would make any of their words telling, so one of them counts."""

    def work(batches):
        for batch in small_batches(batches, "text"):
            words = find_words(batch.column("text"), WORD_BYTES)
            hashes = words.hashes()
            pairs = [least_pairs(hashes[a:b]) for a, b in zip(words.first, words.first[1:])]
            yield pa.record_batch([batch.column("row"), pa.array(pairs, pa.list_(pa.int64()))], ["row", "pairs"])

    kept, seen = [], set()
    for r in sample.where("toxic = 1").select("row", "text").mapInArrow(work, "row long, pairs array<long>").orderBy("row").collect():
        if seen.isdisjoint(enumerate(r.pairs)):
            kept.append(r.row)
        seen.update(enumerate(r.pairs))
    return kept


def count_features(sample: DataFrame, toxic_rows: list[int]) -> DataFrame:
    """In how many toxic texts (``toxic_rows`` only) and clean ones of ``sample`` each feature occurs; those in three toxic ones."""
    counted = np.array(toxic_rows, np.int64)

    def work(batches):
        for batch in small_batches(batches, "text"):
            words, bad = find_words(batch.column("text"), WORD_BYTES), batch.column("toxic").to_numpy() == 1
            features, used = word_features(words).view(np.int64), np.isin(batch.column("row").to_numpy(), counted) | ~bad
            own = [np.unique(features[a:b]) for a, b in zip(words.first, words.first[1:])]
            for toxic in (True, False):
                some = [f for f, k in zip(own, used & (bad == toxic)) if k]
                if some:
                    found, texts = np.unique(np.concatenate(some), return_counts=True)
                    none = np.zeros(len(found), np.int64)
                    yield pa.record_batch([pa.array(found), *map(pa.array, (texts, none) if toxic else (none, texts))], ["feature", "bad", "good"])

    found = sample.mapInArrow(work, "feature long, bad long, good long").groupBy("feature")
    return found.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where("bad >= 3")


def labelled_chains(sample: DataFrame, known: np.ndarray, most: int) -> pa.Table:
    """``most`` chains with toxic words and as many without, the first of each kind by a hash.

    A word is toxic if it has a feature of ``known`` and its text is toxic.  Columns:
    marked, labels (a byte per word) and features (places in ``known``, a 32-bit
    integer for each of a word's features, the number of them for any other).
    """
    field = Field(known, np.ones(len(known)), 0.0, np.zeros((2, 2)), np.zeros(3))

    def work(batches):
        for batch in small_batches(batches, "text"):
            words = find_words(batch.column("text"), WORD_BYTES)
            if not len(words.start):
                continue
            features, chain = word_features(words), chains(words)
            label = (field.log_odds(features) > 0) & (batch.column("toxic").to_numpy() == 1)[words.text_of]
            index = np.minimum(np.searchsorted(known, features), len(known) - 1)
            index[known[index] != features] = len(known)
            index[:, 1:][index[:, 1:] == index[:, :1]] = len(known)  # a short word repeats its hash and counts once
            index, label = index.astype(np.int32), label.astype(np.uint8)
            first = np.flatnonzero(np.r_[True, chain[1:] != chain[:-1]])
            end, marked = np.r_[first[1:], len(chain)], np.maximum.reduceat(label, first) > 0
            place = mix(np.add.reduceat(features[:, 0], first)).view(np.int64)
            for kind in (True, False):
                some = np.flatnonzero(marked == kind)
                some = some[np.argsort(place[some], kind="stable")[:most]]
                columns = [pa.array(place[some]), pa.array(np.full(len(some), kind)), pa.array([label[first[k] : end[k]].tobytes() for k in some], pa.binary()),
                           pa.array([index[first[k] : end[k]].tobytes() for k in some], pa.binary())]
                yield pa.record_batch(columns, ["place", "marked", "labels", "features"])

    found = sample.mapInArrow(work, "place long, marked boolean, labels binary, features binary")
    return pa.concat_tables(found.where(F.col("marked") == kind).orderBy("place", "labels", "features").limit(most).toArrow() for kind in (True, False))


def fit_field(known: np.ndarray, found: pa.Table, steps: int = 120) -> Field:
    """Train the weights of the features ``known`` on labelled chains."""
    filled = np.array([len(x) for x in found["labels"].to_pylist()], np.int64)
    label = np.frombuffer(b"".join(found["labels"].to_pylist()), np.uint8)
    index = np.frombuffer(b"".join(found["features"].to_pylist()), np.int32).reshape(len(label), -1)
    label, filled, place = in_rows(label, np.repeat(np.arange(len(filled)), filled))
    there = np.arange(label.shape[1]) < filled[:, None]
    seen = np.zeros((2, 2))
    for a in (0, 1):
        for b in (0, 1):
            seen[a, b] = ((label[:, :-1] == a) & (label[:, 1:] == b) & there[:, 1:]).sum()
    theta, squares = np.zeros(len(known) + 6), np.full(len(known) + 6, 1e-8)
    theta[len(known) + 1] = -2.0
    for _ in range(steps):
        weights = theta[: len(known) + 1]  # the last one, of unknown features, is held at 0
        odds = np.zeros(label.shape)
        odds[place] = weights[index].sum(1) + theta[len(known) + 1]
        found, moved = marginals(odds, filled, theta[-4:].reshape(2, 2))
        error = (found - label * there)[place]
        slope = np.bincount(index.ravel(), np.repeat(error, index.shape[1]), len(known) + 1)
        slope = np.concatenate([slope, [error.sum()], (moved - seen).ravel()]) + 0.05 * theta
        slope[len(known)] = 0
        squares += slope**2
        theta -= 0.5 * slope / np.sqrt(squares)
    return Field(known, theta[: len(known)], float(theta[len(known) + 1]), theta[-4:].reshape(2, 2), np.zeros(3))


def document_evidence(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text: 1, log of the expected number of toxic words, and the largest marginal; 1, 0, 0 without words."""
    total = np.diff(np.r_[0, np.cumsum(found)][first])
    most = np.zeros(len(total))
    some = np.diff(first) > 0
    if some.any():
        most[some] = np.maximum.reduceat(found, first[:-1][some])
    return np.stack([np.ones(len(total)), np.log1p(np.maximum(total, 0)), most], 1)


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Regularised logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(bend, x.T @ (p - y) + 0.1 * w)
    return w


def sample_evidence(sample: DataFrame, field: Field) -> pa.Table:
    """The evidence of every text in ``sample``, with its label."""

    def work(batches):
        for batch in small_batches(batches, "text"):
            words = find_words(batch.column("text"), WORD_BYTES)
            found = document_evidence(word_marginals(field.log_odds(word_features(words)), chains(words), field), words.first)
            yield pa.record_batch([batch.column("row"), batch.column("toxic"), *map(pa.array, found.T[1:])], ["row", "toxic", "total", "most"])

    return sample.mapInArrow(work, "row long, toxic int, total double, most double").orderBy("row").toArrow()


def learn_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = 1500, clean_rows: int = 6000, most_chains: int = 6000) -> Field:
    """Train on a bounded sample of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    The sample is the first ``toxic_rows`` and ``clean_rows`` labelled ids by a
    hash, with their whole texts.  An id labelled more than once is toxic if any of
    its labels says so; of several texts with one id the first in order counts.
    Features are counted where the texts are; the driver gets the telling ones and
    at most ``most_chains`` chains of either kind.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    some = lambda value, n: labels.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = some(1, toxic_rows).union(some(0, clean_rows))
    # at most toxic_rows + clean_rows ids
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("toxic").cast("int").alias("toxic"))), "doc_id")
    sample = sample.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).select(F.monotonically_increasing_id().alias("row"), "text", "toxic")
    sample = stored(sample, run_folder(docs.sparkSession, "toxicity"), "sample")
    texts = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    prior = np.array([np.log((texts.get(1, 0) + 0.5) / (texts.get(0, 0) + 0.5)), 0.0, 0.0])
    counted, known = without_near_copies(sample), np.zeros(0, np.uint64)
    if counted and texts.get(0):
        found = count_features(sample, counted).toArrow()
        feature, bad, good = (found[c].to_numpy() for c in ("feature", "bad", "good"))
        known = telling_features(feature.view(np.uint64), bad, good, len(counted), texts[0])
    if not len(known):
        return Field(known, np.zeros(0), -10.0, np.zeros((2, 2)), prior)
    field = fit_field(known, labelled_chains(sample, known, most_chains))
    found = sample_evidence(sample, field)
    evidence = np.stack([np.ones(len(found)), found["total"].to_numpy(), found["most"].to_numpy()], 1)
    field.document = logistic(evidence, found["toxic"].to_numpy())
    return field


def score_toxicity(docs: DataFrame, field: Field, span_from: float = 0.5) -> DataFrame:
    """Add toxicity (0 to 1) and toxic_spans to ``docs`` (any columns, text among them).

    A span is a run of neighbouring words whose marginal reaches ``span_from``,
    as byte offsets into the UTF-8 text.  A null text scores like an empty one.
    Columns of ``docs`` with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def work(batches):
        field = shared.value
        for batch in small_batches(batches, "text"):
            words = find_words(batch.column("text"), WORD_BYTES)
            chain = chains(words)
            found = word_marginals(field.log_odds(word_features(words)), chain, field)
            odds = document_evidence(found, words.first) @ field.document
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            last, text_of = -2, words.text_of
            for k in np.flatnonzero(found >= span_from).tolist():
                text = int(text_of[k])
                start, end = int(words.start[k] - words.offsets[text]), int(words.end[k] - words.offsets[text])
                if k == last + 1 and text == text_of[last]:
                    spans[text][-1]["end"] = end
                else:
                    spans[text].append({"start": start, "end": end})
                last = k
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            new = [pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30)))), pa.array(spans, kind)]
            yield pa.record_batch([*batch.columns, *new], [*batch.schema.names, "toxicity", "toxic_spans"])

    docs = docs.drop("toxicity", "toxic_spans")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(work, f"{schema}, toxicity double, toxic_spans {SPANS}")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document after learning from three quarters of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    field = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    found = score_toxicity(docs.select("doc_id", "text"), field)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "toxic_spans")
