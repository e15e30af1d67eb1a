import random

from strata.llm.language import fit_languages, languages


def written(rnd, letters, words):
    return " ".join("".join(rnd.choices(letters, k=rnd.randint(2, 8))) for _ in range(words))


ALPHABETS = {"aa": "abcdefé", "bb": "cdefghi", "cc": "жзиклмн"}


def test_unseen_texts_mixtures_and_odd_rows(spark):
    rnd = random.Random(4)
    known = [(i, written(rnd, ALPHABETS[lang], 80), lang, "x") for i, lang in enumerate([*ALPHABETS] * 20)]
    known += [(100, None, "aa", "x"), (101, "abc", None, "x"), known[0]]
    docs = spark.createDataFrame(known, "doc_id long, text string, lang string, shares string")
    model = fit_languages(docs)
    assert model.names == ["aa", "bb", "cc"]

    new = [(i, written(rnd, ALPHABETS[lang], 30), lang, {lang}) for i, lang in enumerate([*ALPHABETS] * 10)]
    new += [
        (50, written(rnd, ALPHABETS["aa"], 150) + "\n" + written(rnd, ALPHABETS["cc"], 50), "aa", {"aa", "cc"}),
        (51, None, "und", set()), (52, "", "und", set()), (53, "12 + 3 = ?!\n", "und", set()),
        (54, written(rnd, ALPHABETS["cc"], 100_000).upper(), "cc", {"cc"}),
    ]
    texts = spark.createDataFrame([r[:2] for r in new], "id long, text string")
    got = {r.id: r.l for r in texts.select("id", languages(spark, model, "text").alias("l")).collect()}
    for i, _, lang, held in new:
        assert got[i].lang == lang and {s.lang for s in got[i].shares} == held
        assert abs(sum(s.share for s in got[i].shares) - bool(held)) < 1e-6
        assert got[i].score == (0.0 if lang == "und" else min(1.0, got[i].shares[0].share))
    assert abs(got[50].score - 0.75) < 0.05


def test_without_examples_every_text_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    model = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert [r.l.lang for r in docs.select(languages(spark, model, "text").alias("l")).collect()] == ["und"]
