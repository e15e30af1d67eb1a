import random
import re

from strata.llm import decontaminate
from strata.llm.decontaminate import benchmark_hits, decontaminated

ITEMS = [("1", "The quick brown fox jumps over the lazy dog and runs away home"), ("2", "short item"), ("3", None), ("4", "..."),
         ("5", "the quick brown fox jumps over the lazy dog and"), (None, "nameless one"), ("6", "a a a a a a a a a a a a")]
DOCS = [None, "", "nothing here", "x THE quick, brown fox jumps over the lazy dog AND runs. y", "Short\nITEM short item",
        "a " * 11, "quick brown fox jumps over the lazy dog and", "the nameless one", "the quick brown fox jumps over the lazy dog and runs away home",
        "é short item é"]


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def slow(text, items, window):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1) if item else ():
            for j in range(len(doc) - size + 1):
                if doc[j : j + size] == item[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(name)
    return len(doc), len(hit), sorted(f for f in found if f)


def test_hits_match_brute_force(spark, monkeypatch):
    rnd = random.Random(1)
    items = ITEMS + [(f"r{i}", " ".join(rnd.choices("abc", k=rnd.randrange(1, 9)))) for i in range(12)]
    texts = DOCS + [" ".join(rnd.choices("abcd", k=40)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    table = spark.createDataFrame(items, "item_id string, text string")
    for window in (10, 4):
        expected = {i: slow(t, items, window) for i, t in enumerate(texts)}
        got = {r.doc_id: (r.n_words, r.n_hit, list(r.items)) for r in benchmark_hits(docs, table, window).collect()}
        assert got == expected
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 20)  # several automata give the same
    got = {r.doc_id: (r.n_words, r.n_hit, list(r.items)) for r in benchmark_hits(docs, table, 4).collect()}
    assert got == expected


def test_rows_with_equal_or_no_ids_stay_apart(spark, monkeypatch):
    rows = [(1, DOCS[3]), (1, "nothing here"), (None, "short item"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    table = spark.createDataFrame(ITEMS, "item_id string, text string")
    expected = sorted((str(i), *slow(t, ITEMS, 10)) for i, t in rows)
    for size in (1000, 10):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", size)
        got = benchmark_hits(docs, table).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, list(r.items)) for r in got) == expected


def test_spans_are_cut_and_covered_rows_dropped(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(DOCS)], "doc_id long, text string")
    left = {r.doc_id: r.text for r in decontaminated(docs, spark.createDataFrame(ITEMS, "item_id string, text string"), most_covered=0.9).collect()}
    assert left == {0: None, 1: "", 2: "nothing here", 3: "x . y", 6: DOCS[6], 7: "the ", 9: "é é"}


def test_blocks_of_items_do_not_change_what_is_cut(spark, monkeypatch):
    some = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    items = spark.createDataFrame([("1", some("a", 30)), ("2", some("b", 30)), ("3", " ".join(some("a", 30).split()[15:]) + " " + some("c", 12))], "item_id string, text string")
    texts = [some("x", 40) + " " + some("a", 30) + " " + some("b", 30), some("x", 90) + " " + some("a", 30) + " " + some("c", 12) + " end", None, "x"]
    docs = spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string")
    expected = sorted([some("x", 90) + " end", "", "x"])
    for size in (1000, 30):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", size)
        assert sorted(r.text or "" for r in decontaminated(docs, items).collect()) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert [tuple(r) for r in benchmark_hits(docs, items.limit(0)).collect()] == [(1, 2, 0, [])]
    assert benchmark_hits(docs.limit(0), items).count() == 0
