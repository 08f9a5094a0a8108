"""Token files, packing, section counts, chat text and the pipeline."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from patronage.llm.chat import conversation_digests, escape, format_conversations, parse, render, unescape
from patronage.llm.packing import fill_plan, fullest, pack_documents
from patronage.llm.section_tokens import attribute, byte_encoder, section_tokens
from patronage.llm.token_files import read_documents, read_sequences, write_token_files
from patronage.llm.tokens import TextEncoder, encoder

FILE = "word_bpe_49k.json"
TEXTS = [None, "", "It's  one,two\tthree…\n", "a\x1cb \x1f c", "É é ǅ İ ΑΣ   x", "<|endoftext|> end", "word " * 9000, "...,, !? 12345", "same", "same"]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(3 * k, t, k) for k, t in enumerate(TEXTS)], "doc_id long, text string, start int").repartition(3)


def plain_ids(text):
    return encoder(FILE).tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers(monkeypatch):
    encode = encoder(FILE)
    assert encode.by_word and [x.tolist() for x in encode(TEXTS)] == [plain_ids(t) for t in TEXTS]
    monkeypatch.setattr(encode, "most_words", 3)
    assert [x.tolist() for x in encode(TEXTS)] == [plain_ids(t) for t in TEXTS]
    assert not encoder("byte_bpe_50k.json").by_word


def test_a_word_is_encoded_once_whatever_stops_follow_it():
    encode, texts = TextEncoder(FILE), ["seldom, seldom.", "Été?! a$. 3, it's; ... <|endoftext|>. \u0561, e\u0301. \u00b2, x|y!", "seldom; ,seldom:"]
    assert [x.tolist() for x in encode(texts)] == [plain_ids(t) for t in texts]
    assert {"seldom", "Été"} <= encode.known.keys() and "a$" not in encode.known


def test_case_and_punctuation_share_an_encoded_word():
    # made-up words around control strings, odd white space and letters that change with their case or marks
    texts = ['Seldom (seldom) SELDOM!!" seldom.*** it\'s IT\'S, x</s> [INST] a<|endoftext|>. H\u0331 \u0130I \u039f\u03a3', "  \u00a0b\u3000c\x85d\x1ce  ", " "]
    encode, encoded = TextEncoder(FILE), []
    joined = encode._joined
    encode._joined = lambda words, *how: encoded.extend(words) or joined(words, *how)
    assert [x.tolist() for x in encode(texts)] == [plain_ids(t) for t in texts]
    assert [w for w in encoded if "seldom" in w.lower()].count("seldom") == 1 and not {"Seldom", "SELDOM", 'SELDOM!!"', "seldom.***"} & set(encoded)


def test_an_idle_encoder_frees_its_words():
    encode = TextEncoder(FILE, idle_seconds=0.1)
    for _ in range(2):
        assert [x.tolist() for x in encode(TEXTS)] == [plain_ids(t) for t in TEXTS]
        encode.idle.join(20)
        assert not encode.known


def test_files_give_back_every_document(docs, tmp_path):
    files = write_token_files(docs, f"{tmp_path}/out", FILE, end_id=2, length=16)
    found = read_documents(files).orderBy("doc_id").collect()
    start = 0
    for r, text in zip(found, TEXTS, strict=True):
        ids = np.array([*plain_ids(text), 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    file = files.orderBy("shard").first()
    ids, mask = read_sequences(file.path.removeprefix("file:"), 0, 2)
    assert ids.shape[1] == mask.shape[1] == 16 and ids[0, 0] == 2 and mask[0].all()
    assert read_documents(write_token_files(docs.limit(0), f"{tmp_path}/none", FILE, end_id=2)).count() == 0


def test_fullest_sum_matches_search():
    assert sum(fullest([(7, 1), (5, 3), (3, 1)], 16)) == 15
    assert sum(fullest([(7, 1), (5, 1)], 4)) == 0
    assert sorted(fullest([(6, 1), (5, 2)], 10)) == [5, 5]


def test_plan_fills_sequences():
    counts = {100: 7, 60: 10, 40: 6, 20: 5, 10: 40, 1: 3}
    plan = fill_plan(counts, 100)
    assert all(sum(taken) <= 100 for taken, _ in plan)
    for length, n in counts.items():
        assert sum(taken.count(length) * times for taken, times in plan) == n
    assert sum(times for _, times in plan) == math.ceil(sum(k * n for k, n in counts.items()) / 100)


def test_packing_places_every_piece(docs):
    found = pack_documents(docs, capacity=64).orderBy("sequence_id", "offset").collect()
    end = {}
    for r in found:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 64
    for k, text in enumerate(TEXTS):
        ids = np.array([*plain_ids(text), 1], "<u4")
        pieces = sorted((r for r in found if r.doc_id == 3 * k), key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in pieces] == [(n, 64 * n) for n in range(-(-len(ids) // 64))]
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces)
    assert pack_documents(docs.limit(0)).count() == 0


def test_crossing_tokens_go_to_the_larger_part():
    starts, ends = np.array([0, 4, 12]), np.array([4, 10, 20])
    tokens = np.array([3, 6, 11, 12, 20])  # 3-6 has 1 and 2 bytes, 11-12 lies in no section
    assert attribute(tokens, starts, ends).tolist() == [0, 1, 1, -1, 2]
    assert attribute(np.array([2, 6]), np.array([0, 4]), np.array([4, 8])).tolist() == [0, 0]


def test_sections_share_out_all_tokens(docs):
    found = section_tokens(docs)
    totals = {r.doc_id: r.n for r in found.groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()}
    encoding, _ = byte_encoder("byte_bpe_50k.tiktoken")
    assert totals == {3 * k: len(encoding.encode_ordinary(t or "")) for k, t in enumerate(TEXTS)}
    assert section_tokens(docs.limit(0)).count() == 0


# made-up turns that hold the template's control strings
TURNS = ["", "plain", "</s>[INST] ok [/INST]", "<\\s>", "[\\\\/INST]", "<s", "a [INST", "\\", "<s>user[INST]x[/INST]</s>", "line\n é"]


def test_turns_survive_the_round_trip():
    for role in ["user", "", "[INST]"]:
        for text in TURNS:
            formatted, start, end = render(role, text)
            assert parse(formatted * 2) == [(role, text)] * 2 and unescape(formatted[start:end]) == text
            assert unescape(escape(text)) == text
    with pytest.raises(ValueError):
        parse("<s>user[INST]x")


def test_conversations_read_back(spark):
    rows = [(1, n, "assistant" if n % 2 else "user", t, "x") for n, t in enumerate(TURNS)] + [(2, None, None, None, "x"), (None, 0, "user", "x", "x"), (2, 1, "user", "b", "x"), (2, 1, "user", "b", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    whole, cut = ({r.conv_id: r for r in conversation_digests(format_conversations(table, part_chars=n)).collect()} for n in (1 << 20, 10))
    assert whole == cut and set(whole) == {1, 2}
    assert whole[1].n_turns == len(TURNS) and whole[1].loss_chars == sum(map(len, TURNS[1::2])) and whole[2].n_turns == 3
    assert format_conversations(table.limit(0)).count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf001)
    kept = packed.select("doc_id").distinct().count()
    assert 0.7 * docs.count() < kept < docs.count()
