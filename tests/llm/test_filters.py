"""Language identification, toxicity, URL filters and benchmark passages."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from patronage.llm.decontaminate import FMIndex, contaminated_documents, mark_benchmarks
from patronage.llm.language import document_languages, identify_language, learn_languages
from patronage.llm.toxicity import document_toxicity, learn_toxicity, score_toxicity
from patronage.llm.url_filter import filter_urls

ENGLISH = "the weather was fine and they went for a walk along the river with their friends "
GERMAN = "das Wetter war schön und sie gingen mit ihren Freunden am Fluss entlang spazieren "


@pytest.fixture(scope="module")
def dictionaries():
    return {"en": ENGLISH.encode() * 3, "de": GERMAN.lower().encode() * 3}


def test_language_of_odd_texts(spark, dictionaries):
    rows = [(1, "They went along the river", "x"), (2, "mit ihren Freunden am Fluss", "x"), (3, None, "x"), (4, "", "x"),
            (5, "123 -- !", "x"), (6, GERMAN * 3000, "x"), (1, "They went along the river", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = identify_language(docs, dictionaries)
    assert found.columns == ["doc_id", "text", "lang_pred", "score", "accepted"]
    assert sorted((r.doc_id, r.lang_pred, r.accepted) for r in found.collect()) == [
        (1, "en", True), (1, "en", True), (2, "de", True), (3, "und", False), (4, "und", False), (5, "und", False), (6, "de", True)]


def test_language_rejects_narrow_margins(spark, dictionaries):
    docs = spark.createDataFrame([(1, "They went along the river")], "doc_id long, text string")
    assert not identify_language(docs, dictionaries, least_margin=0.9).first().accepted


def test_language_without_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert learn_languages(none) == {}
    assert identify_language(none, {}).count() == 0
    assert identify_language(spark.createDataFrame([(1, "words")], "doc_id long, text string"), {}).first().lang_pred == "und"


def test_language_held_out_accuracy(spark, sf001):
    found = document_languages(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_toxicity_marks_words(spark):
    # made-up insults in made-up sentences
    draw = random.Random(3)
    words = [f"{a}{b}" for a in "kalo mire tusa veno".split() for b in "ba de fi go lu".split()]
    rows = []
    for k in range(400):
        text = [draw.choice(words) for _ in range(30)]
        if k % 4 == 0:
            text[10:12] = ["zurkel", draw.choice(["grobnit", "grobnas"])]
        rows.append((k, " ".join(text), int(k % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    field = learn_toxicity(docs, docs.select("doc_id", "toxic"))
    odd = [(1, "kaloba Zurkel grobnum mirede"), (2, "kaloba mirede"), (3, None), (4, ""), (5, "kaloba " * 30000 + "zurkel zurkel")]
    found = {r.doc_id: r for r in score_toxicity(spark.createDataFrame(odd, "doc_id long, text string"), field).collect()}
    assert [found[k].toxicity >= 0.3 for k in range(1, 6)] == [True, False, False, False, True]
    assert [tuple(s) for s in found[1].toxic_spans] == [(7, 21)] and not found[2].toxic_spans
    assert found[3].toxicity == found[4].toxicity


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "words")], "doc_id long, text string")
    field = learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= score_toxicity(docs, field).first().toxicity <= 1
    assert score_toxicity(docs.limit(0), field).count() == 0


def test_toxicity_held_out(spark, sf001):
    found = document_toxicity(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in found) / len(found) > 0.9
    assert sum(r.predicted and not r.toxic for r in found) <= 2


def test_url_rules(spark):
    urls = ["http://a.example.net/en/1", "https://EXAMPLE.net/de/", "http://net", "http://net/x?y", "http://internet/x", "ftp://x.org/fr/#a",
            "http://example.com/de", None, "no host", "http://example.com/de/?q=://org/fr/", "http://example.net/en/"]
    pages = spark.createDataFrame([(k, u, "old") for k, u in enumerate(urls + urls[:1])], "page_id long, url string, rule string")
    rules = [("net", "/", "block"), ("Example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), (None, "/", "block")]
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in filter_urls(pages, rules).collect()}
    none = (None, "allow")
    assert [found[k] for k in range(12)] == [
        ("example.net/en/", "allow"), ("net/", "block"), none, ("net/", "block"), none, ("org/fr/", "allow"), none, none, none,
        ("example.com/de/", "block"), ("example.net/en/", "allow"), ("example.net/en/", "allow")]
    assert filter_urls(pages, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == 12
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_full_bloom_filter_changes_nothing(spark):
    rules = spark.createDataFrame([(f"h{k}.org", "/", "block") for k in range(500)], "host string, path string, verdict string")
    pages = spark.createDataFrame([(k, f"http://h{k}.org/") for k in range(0, 1000, 50)], "page_id long, url string")
    found = filter_urls(pages, rules, most_blocks=1).collect()
    assert all((r.verdict == "block") == (r.page_id < 500) for r in found)


def expected_hits(text: str | None, items: dict[str, str | None], window: int) -> tuple[int, int, list[str]]:
    words = lambda x: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))
    own, hit, found = words(text), set(), set()
    for item, content in items.items():
        of = words(content)
        for at in range(max(1, len(of) - window + 1) if of else 0):
            phrase = of[at : at + window]
            for k in range(len(own) - len(phrase) + 1):
                if own[k : k + len(phrase)] == phrase:
                    hit.update(range(k, k + len(phrase)))
                    found.add(item)
    return len(own), len(hit), sorted(found)


def test_benchmark_passages_match_a_plain_search(spark):
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(["a", "B", "cc", "é", "d-d"]) for _ in range(n))
    items = {"1": text(6), "2": text(3), "10": "a", "3": None, "4": "...", "5": text(9)}
    docs = {k: text(draw.randrange(60)) for k in range(80)} | {100: None, 101: "", 102: items["5"], 103: text(5000)}
    benchmark = spark.createDataFrame([(int(k), v) for k, v in items.items()], "item_id long, text string")
    for window, without in ((4, "10"), (4, None)):
        used = {k: v for k, v in items.items() if k != without}
        table = spark.createDataFrame([(k, v, 1) for k, v in docs.items()], "doc_id long, text string, items int")
        found = mark_benchmarks(table, benchmark.where(F.col("item_id").cast("string").isin(list(used))), window).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {k: expected_hits(v, used, window) for k, v in docs.items()}


def test_spans_cover_the_passage(spark):
    docs = spark.createDataFrame([(1, "Ünder x one TWO three, four y")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "one two three"), (8, "three four")], "item_id long, text string")
    spans = mark_benchmarks(docs, benchmark).first().spans
    assert ["Ünder x one TWO three, four y".encode()[s.start : s.end] for s in spans] == [b"one TWO three, four"]
    assert mark_benchmarks(docs, benchmark.limit(0)).first().n_hit == 0
    assert mark_benchmarks(docs.limit(0), benchmark).count() == 0
    with pytest.raises(ValueError):
        mark_benchmarks(docs, benchmark, most_benchmark_bytes=5)


def test_index_locates_every_occurrence():
    import numpy as np
    draw = np.random.default_rng(1)
    text = np.r_[draw.integers(1, 4, 500), 0]
    index = FMIndex(text, 3)
    phrase = np.array([[1, 2, 1]])
    low, high = index.search(phrase, np.array([3]))
    found = sorted(index.locate(np.arange(low[0], high[0])).tolist())
    assert found == [k for k in range(499) if text[k : k + 3].tolist() == [1, 2, 1]]


def test_no_passage_gives_the_hash_of_nothing(spark, sf001):
    found = contaminated_documents(spark, sf001)
    assert found.where("n_items = 0").select("items_sha256").distinct().collect()[0][0] == hashlib.sha256(b"").hexdigest()
    assert 0 < found.where("contaminated").count() < found.count() / 10
