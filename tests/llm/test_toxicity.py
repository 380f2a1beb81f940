"""The toxicity chain on texts that its fit has not seen, and on odd rows."""

import os

from pyspark.sql import functions as F

from cardwatch.llm.toxicity import fit_chain, predict_chain, score_toxicity, toxic_markers, with_categories

CATEGORIES = ["abusive", "severe", "toxic"]


def test_finds_toxic_texts_that_the_fit_has_not_seen(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    models = fit_chain(with_categories(docs, labels.where("doc_id % 2 = 0")), CATEGORIES)
    unseen = docs.join(labels.where("doc_id % 2 = 1 and toxic is not null").select("doc_id", "toxic").distinct(), "doc_id")
    found = predict_chain(unseen, CATEGORIES, models).select("lang", F.col("toxic") == 1, F.col("p_toxic") >= 0.5).collect()
    toxic = [guess for _, truth, guess in found if truth]
    clean = [guess for _, truth, guess in found if not truth]
    assert sum(toxic) >= 0.9 * len(toxic) > 0
    assert sum(clean) <= 0.005 * len(clean)
    for lang in {lang for lang, truth, _ in found if truth}:
        own = [guess for other, truth, guess in found if truth and other == lang]
        assert sum(own) >= 0.7 * len(own), lang


def test_markers_are_found_in_any_language(spark):
    # Made-up words; "grobian..." stands for an insult with many endings.
    rows = [(f"der grobian{'abcdefghijklmno'[i]} kam", 1) for i in range(15)] + [("der mann kam", 0)] * 60
    marked = toxic_markers(spark.createDataFrame(rows, "text string, toxic int")).collect()
    assert [row.term for row in marked] == ["grobia"]


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "made-up text"), (2, "a" * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    rows = score_toxicity(docs, labels).collect()
    assert len(rows) == 4
    assert all(row.p_toxic is None and row.toxic is False for row in rows)
    assert score_toxicity(docs.limit(0), labels).count() == 0
