import hashlib
import re

from strata.llm.exact import drop_exact_duplicates, exact_duplicates

LONG = "Same start of a long text, " * 10
ROWS = [(1, "Some Text"), (2, "some text"), (3, None), (4, ""), (5, "other"), (6, LONG + "a"), (7, LONG + "b"),
        (8, LONG + "B"), (9, "ÉTÉ"), (10, "été"), (11, "other"), (11, "other"), (None, "alone"), (12, "some  text")]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(lowered(t), []).append(i)
    out = []
    for t, ids in groups.items():
        keep = max(ids, key=lambda i: (i is not None, i))
        for i in set(ids):
            for copy in range(ids.count(i)):
                out.append((i, keep, len(ids), i == keep and copy == 0, hashlib.sha256(t.encode()).hexdigest()))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, kept string")
    assert sorted(map(tuple, exact_duplicates(docs, digest_all=True).collect()), key=str) == expected(ROWS)
    some = {r[:4]: r[4] for r in map(tuple, exact_duplicates(docs).collect())}
    assert set(some) == {r[:4] for r in expected(ROWS)}
    assert all(v is None for k, v in some.items() if k[2] == 1 and k[0] in (5, 9, 10))


def test_drop_keeps_columns_and_one_row_of_each_text(spark):
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, kept string")
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    rows = left.collect()
    assert sorted((r.doc_id for r in rows), key=str) == sorted([2, 4, 6, 8, 9, 10, 11, None, 12], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs).count() == 0 and drop_exact_duplicates(docs).count() == 0


def test_dropping_copies_shuffles_whole_texts_once(spark):
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, kept string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = spark._jvm.PythonSQLUtils.explainString(drop_exact_duplicates(docs)._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[.*\btext#", plan)) == 1
