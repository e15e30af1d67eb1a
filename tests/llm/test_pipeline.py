import corpus_pipeline
from corpus_pipeline import STAGES, run
from strata.llm.tokens import decoded


def test_stages_take_effect_and_keep_clean_documents(spark, scratch):
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()
    clean = [" ".join(words[(i * k) % 20] + str(i % 7) for k in range(1, 40)) for i in range(40)]
    leak = "one two three four five six seven eight nine ten eleven"
    rows = [(i, t) for i, t in enumerate(clean)] + [(100 + i, clean[i] + " horrible") for i in range(12)]
    rows += [(200, clean[0].upper()), (201, clean[20] + " " + leak), (202, leak), (203, None), (204, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, 0) for i in range(40)] + [(100 + i, 1, 1) for i in range(11)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    seen = spark.read.parquet(f"{scratch}/documents.parquet")
    left = []
    for _, stage in STAGES[:-1]:
        seen = stage(spark, seen, scratch)
        assert seen.columns == docs.columns
        left.append({r.doc_id for r in seen.select("doc_id").collect()})
    assert left[0] == {i for i, _ in rows if not 100 <= i < 200}
    assert left[0] - left[1] == {0, 203}  # the largest id of equal texts stays
    assert left[2] - left[3] == {202}
    ids = decoded(run(spark, scratch), corpus_pipeline.TOKENIZER)
    texts = {r.doc_id: r.text for r in ids.collect()}
    assert set(texts) == left[3] and not any(leak in t for t in texts.values())
