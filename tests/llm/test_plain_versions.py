"""Operators on training data against plain statements of what they compute, on small random input."""

import hashlib
import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from patronage.llm.chat import format_conversations, formatted_conversation_digests, parse
from patronage.llm.language import compressors, identify_language, learn_margin, plain
from patronage.llm.packing import fill_plan
from patronage.llm.section_tokens import byte_encoder, section_tokens, token_ids
from patronage.llm.toxicity import marginals
from patronage.llm.url_filter import filter_urls


def test_marginals_sum_over_all_labellings():
    draw = np.random.default_rng(2)
    filled, moves = np.array([5, 1, 3]), draw.normal(size=(2, 2))
    odds = draw.normal(size=(3, 5))
    found, moved = marginals(odds, filled, moves)
    expected_moves = np.zeros((2, 2))
    for row, length in enumerate(filled):
        total, toxic, pairs = 0.0, np.zeros(5), np.zeros((2, 2))
        for states in itertools.product((0, 1), repeat=length):
            steps = list(zip(states, states[1:]))
            weight = np.exp(sum(o for o, s in zip(odds[row], states) if s) + sum(moves[s] for s in steps))
            total += weight
            toxic[:length] += weight * np.array(states)
            for s in steps:
                pairs[s] += weight
        assert np.allclose(found[row], toxic / total)
        expected_moves += pairs / total
    assert np.allclose(moved, expected_moves)


def test_no_control_string_is_left_inside_a_turn(spark):
    draw = random.Random(8)
    pieces = ["<s>", "</s>", "[INST]", "[/INST]", "\\", "<", "[", "s>", "INST]", "/", "ok", " ", "\n", "é"]  # made up to clash with the template
    rows = [(k // 4, k % 4, draw.choice(["user", "assistant"]), "".join(draw.choice(pieces) for _ in range(draw.randrange(9)))) for k in range(800)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in format_conversations(table).collect():
        own = [x for x in rows if x[0] == r.conv_id]
        assert parse(r.text) == [x[2:] for x in own]
        assert len(re.findall(r"</?s>|\[/?INST\]", r.text)) == 4 * len(own)
    for r in formatted_conversation_digests(table).collect():
        own = [x for x in rows if x[0] == r.conv_id]
        learned = "".join(x[3] for x in own if x[2] == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{x[2]}\n{x[3]}\n" for x in own).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (4, len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_tokens_of_every_line(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choice(["word", " the", "\n", "\n\n", "  ", "é", "1", "...", " \n "]) for _ in range(draw.randrange(30))) for _ in range(60)]
    found = section_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    encoding, _ = byte_encoder("byte_bpe_50k.tiktoken")
    for k, text in enumerate(texts):
        line_of_byte, line = [], 0
        for byte in text.encode():
            line_of_byte.append(line)
            line += byte == 10
        counts, at = {}, 0
        for token in encoding.encode_ordinary(text):
            size = len(encoding.decode_single_token_bytes(token))
            lines = line_of_byte[at : at + size]
            owner = min(set(lines), key=lambda x: (-lines.count(x), x))
            counts[owner] = counts.get(owner, 0) + 1
            at += size
        assert {r.section: r.n_tokens for r in found if r.doc_id == k and r.n_tokens} == counts


def test_very_long_white_space(spark):
    encoding, sizes = byte_encoder("byte_bpe_50k.tiktoken")
    text = "a" + " " * 1_000_000 + "b\n" + "\n" * 300_000
    assert sizes[token_ids(encoding, text)].sum() == len(text)
    found = section_tokens(spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b")], "doc_id long, text string")).collect()
    assert len(found) == 1 and found[0].end == 1_000_002


def fewest(lengths, capacity):
    """The fewest sequences that hold ``lengths``, by trying every place for every piece."""
    best = len(lengths)

    def place(k, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if k == len(lengths):
            best = len(bins)
            return
        for at in range(len(bins)):
            if bins[at] + lengths[k] <= capacity:
                place(k + 1, [*bins[:at], bins[at] + lengths[k], *bins[at + 1 :]])
        place(k + 1, [*bins, lengths[k]])

    place(0, [])
    return best


def test_packing_needs_hardly_more_sequences_than_the_best_plan():
    draw, more = random.Random(6), 0
    for _ in range(150):
        lengths = sorted((draw.randrange(1, 21) for _ in range(draw.randrange(1, 9))), reverse=True)
        plan = fill_plan({n: lengths.count(n) for n in lengths}, 20)
        extra = sum(times for _, times in plan) - fewest(lengths, 20)
        assert 0 <= extra <= 1
        more += extra
    assert more <= 5


def test_url_rules_by_hand(spark):
    draw = random.Random(9)
    hosts = ["org", "a.org", "b.a.org", "xa.org", "net"]
    rules = [(h, p, draw.choice(["allow", "block"])) for h in hosts[:3] for p in ("/", "/x", "/x/y")]
    urls = [f"http://{draw.choice(hosts)}{draw.choice(['', '/', '/x', '/x/y/z', '/X', '?/x', '#/x/y'])}" for _ in range(200)]
    found = {r.page_id: r for r in filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    for k, url in enumerate(urls):
        host, path = re.match(r"http://([^/?#]*)([^?#]*)", url).groups()
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=(None, None, "allow"))
        assert found[k].verdict == best[2] and found[k].rule == (best[0] and best[0] + best[1])


def test_language_is_the_shortest_encoding(spark):
    draw = random.Random(3)
    words = {"x": ["kala", "mosi", "terun", "vi"], "y": ["strep", "hund", "glim", "ov"]}
    text = lambda k: " ".join(draw.choice(words[k]) for _ in range(draw.randrange(1, 30)))
    dictionaries = {k: plain(" ".join(text(k) for _ in range(60))) for k in words}
    rows = [(n, text(k), k) for n, k in enumerate("xy" * 40)] + [(90, "½ ² 7", "x"), (91, text("x") + " " + text("y"), "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_language(docs, dictionaries).collect()}
    for n, text_of, _ in rows[:80]:
        sizes = [len(c.compress(plain(text_of))) for c in compressors(list(dictionaries.values()))]
        assert found[n].lang_pred == list(dictionaries)[int(np.argmin(sizes))]
    assert found[90].lang_pred == "und"  # number signs are no letters
    margin = learn_margin(docs, dictionaries, lost=0.1)
    right = docs.join(identify_language(docs.select("doc_id", "text"), dictionaries, margin).drop("text"), "doc_id").where("lang = lang_pred")
    assert 0 < right.where(~F.col("accepted")).count() <= 0.1 * right.count() + 1


def test_margin_counts_every_known_row(spark):
    dictionaries = {"x": plain("kala mosi terun vi " * 9), "y": plain("strep hund glim ov " * 9)}
    order = [r.id for r in spark.range(5001).orderBy(F.xxhash64("id")).collect()]
    # made-up texts, one of them between the languages
    clear, narrow = "kala mosi terun vi kala", "kala mosi terun vi strep hund glim"
    for odd in (order[0], order[-1]):
        docs = spark.range(5001).select(F.col("id").alias("doc_id"), F.when(F.col("id") == odd, narrow).otherwise(clear).alias("text"), F.lit("x").alias("lang"))
        least = identify_language(docs.where(F.col("doc_id") == odd), dictionaries).first()
        assert least.lang_pred == "x" and learn_margin(docs, dictionaries, lost=0.0) == least.score
