"""Toxicity categories by a chain of linear models.

Categories are predicted one after the other. Each model sees a text's hashed words, the
beginnings of its words, and the probabilities of the categories before it; in training these
come from models that haven't seen the text, as they won't have in use.

Beginnings find insults in languages that inflect and compound words, where the same stem is
seldom followed by the same ending twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, udf
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from cardwatch.llm.components import stored
from cardwatch.llm.words import WordHasher, mix

#: Labelled texts that the chain is fitted on, about, and the folds for predictions on unseen texts.
TRAINING_DOCS, FOLDS = 12_000, 2
#: Partitions of the training texts. Their number is bounded, and each step of a fit is a job over all of them.
PARTS = 4
#: Hash buckets of the words, enough that a long text seldom meets an insult's by chance. The
#: probabilities of earlier categories follow them as features.
BUCKETS = 1 << 18
#: Models look only at buckets that at least so many training texts have, and such a share of them.
SEEN_TEXTS, SEEN_SHARE = 3, 0.002
#: Bytes of a word's beginning, how often a text must have it for each of its features, and in
#: how many words once on average, so that a long text doesn't have them all by chance.
BEGINNING, TIMES, SPACING = 6, (1, 2, 3), 300


def _seen_words(texts: pa.Array) -> list[np.ndarray]:
    """Buckets of each text's distinct words and of their beginnings, which have one for each of ``TIMES``.

    Words are runs of letters and digits in any case.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{N}]+", " ")
    found = []
    for (_, words, offsets), (_, starts, _) in zip(WordHasher().blocks(plain), WordHasher(BEGINNING).blocks(plain)):
        for first, end in zip(offsets[:-1], offsets[1:]):
            stems, counts = np.unique(starts[first:end], return_counts=True)
            places = [words[first:end], *(mix(stems[counts >= max(times, (end - first) / SPACING)] + np.uint64(times)) for times in TIMES)]
            found.append(np.unique(np.concatenate(places) % np.uint64(BUCKETS)).astype(np.int32))
    return found


@arrow_udf(ArrayType(IntegerType()))
def _word_buckets(texts: pa.Array) -> pa.Array:
    return pa.array(_seen_words(texts), pa.list_(pa.int32()))


@udf(VectorUDT())
def _vector(words, chances, size):
    places = [*words, *range(size, size + len(chances))]
    return Vectors.sparse(size + len(chances), places, [1.0] * len(words) + chances)


def _with_common_words(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Number the buckets in ``_words`` that enough texts have, and drop the rest; returns the kept ones too."""
    least = max(SEEN_TEXTS, SEEN_SHARE * docs.count())
    counts = docs.select(F.explode("_words").alias("word")).groupBy("word").count().where(F.col("count") >= least)
    common = np.zeros(BUCKETS, bool)
    common[[row.word for row in counts.collect()]] = True
    place = np.cumsum(common, dtype=np.int32) - 1

    @arrow_udf(ArrayType(IntegerType()))
    def places(words: pa.Array) -> pa.Array:
        rows = (np.asarray(row, np.int32) for row in words.to_pylist())
        return pa.array([place[row[common[row]]] for row in rows], pa.list_(pa.int32()))

    return docs.withColumn("_words", places("_words")), np.flatnonzero(common)


def _fit(docs: DataFrame, category: str) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol="_features", labelCol=category, probabilityCol="_chance", rawPredictionCol="_raw",
                              predictionCol="_predicted", elasticNetParam=1.0, regParam=0.0005, maxIter=30).fit(docs)


def fit_chain(labelled: DataFrame, categories: list[str], id_column: str = "doc_id",
              text_column: str = "text") -> list[tuple[np.ndarray, float] | None]:
    """Fit the models of the chain on texts with a 0/1 column for each category.

    The fit uses the rows whose hashed id falls into a share that holds about
    ``TRAINING_DOCS`` of them. Returns the weights and the intercept of each category's
    model, or None for a category with only one value.
    """
    labelled = labelled.dropna(subset=categories)
    share = min(1.0, TRAINING_DOCS / max(1, labelled.count()))
    place = F.pmod(F.xxhash64(id_column), F.lit(1_000_000))
    docs = stored(labelled.where(place < int(share * 1_000_000)).select(
        _word_buckets(F.col(text_column)).alias("_words"), F.pmod(F.xxhash64(F.lit(1), id_column), F.lit(FOLDS)).alias("_fold"),
        *(F.col(c).cast("double").alias(c) for c in categories)))
    docs, kept = _with_common_words(docs)
    docs = stored(docs)
    models: list[tuple[np.ndarray, float] | None] = []
    earlier: list[str] = []
    for category in categories:
        if docs.select(category).distinct().count() < 2:
            models.append(None)
            continue
        ready = stored(docs.withColumn("_features", _vector(
            "_words", F.array(*earlier).cast("array<double>"), F.lit(len(kept))))).coalesce(PARTS)
        model = _fit(ready, category)
        weights, found = np.zeros(BUCKETS + len(earlier)), model.coefficients.toArray()
        weights[kept], weights[BUCKETS:] = found[:len(kept)], found[len(kept):]
        models.append((weights, model.intercept))
        if category == categories[-1]:
            break
        name = f"p_{category}"
        parts = [_fit(ready.where(F.col("_fold") != fold), category).transform(ready.where(F.col("_fold") == fold))
                 .select(*docs.columns, vector_to_array("_chance")[1].alias(name)) for fold in range(FOLDS)]
        docs = parts[0]
        for part in parts[1:]:
            docs = docs.unionByName(part)
        docs = stored(docs)
        earlier.append(name)
    return models


def predict_chain(docs: DataFrame, categories: list[str], models: list[tuple[np.ndarray, float] | None],
                  text_column: str = "text") -> DataFrame:
    """Add ``p_<category>`` for each category, null where it has no model. A null text is an empty one."""
    fitted = [model for model in models if model is not None]

    @arrow_udf(ArrayType(DoubleType()))
    def chances(texts: pa.Array) -> pa.Array:
        found = []
        for words in _seen_words(texts):
            row: list[float] = []
            for weights, intercept in fitted:
                score = intercept + weights[words].sum() + weights[BUCKETS:] @ np.array(row)
                row.append(float(1 / (1 + np.exp(-score))))
            found.append(row)
        return pa.array(found, pa.list_(pa.float64()))

    places = iter(range(len(fitted)))
    columns = {f"p_{category}": F.lit(None).cast("double") if model is None else F.col("_chances")[next(places)]
               for category, model in zip(categories, models)}
    return docs.withColumn("_chances", chances(F.col(text_column))).select(
        *docs.columns, *(column.alias(name) for name, column in columns.items()))


#: Letters of a term: longer words count by their beginning.
TERM = 6
#: A marker is in at least so many toxic texts, and so many standard errors above its share by chance.
LEAST_TEXTS, ERRORS = 10, 5
#: Markers that make a toxic text severe.
SEVERE = 5


def _terms(text: str) -> Column:
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.substring(w, 1, TERM))


def toxic_markers(labelled: DataFrame) -> DataFrame:
    """Terms that are far more frequent in toxic texts than in others, for rows of (text, toxic), in any language.

    A marker is in at least ``LEAST_TEXTS`` toxic texts. Their number lies ``ERRORS`` standard errors
    above what the term's frequency and the share of toxic texts let expect.
    """
    share = labelled.agg(F.avg(F.col("toxic").cast("double")).alias("share"))
    counts = (labelled.select("toxic", F.explode(F.array_distinct(_terms("text"))).alias("term"))
              .groupBy("term").agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic_texts")))
    expected = F.col("texts") * F.col("share")
    return (counts.where(F.col("toxic_texts") >= LEAST_TEXTS).join(F.broadcast(share))
            .where(F.col("toxic_texts") - expected >= ERRORS * F.sqrt(expected)).select("term"))


def with_categories(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents with the categories ``abusive``, ``severe`` and ``toxic`` as 0/1 columns.

    Labels only say whether a text is toxic. A toxic text is abusive if it has a marker of toxic
    texts, and severe if it has ``SEVERE`` of them, repeats counted. Documents with a null id or
    label are left out.
    """
    labelled = stored(docs.select("doc_id", "text").join(
        labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"]), "doc_id"))
    rows = labelled.where("toxic = 1").select("doc_id", F.explode(_terms("text")).alias("term"))
    marked = (rows.join(toxic_markers(labelled), "term", "left_semi").groupBy("doc_id").agg(F.count("*").alias("_markers")))
    markers = F.coalesce("_markers", F.lit(0))
    return labelled.join(marked, "doc_id", "left").select(
        "doc_id", "text", (markers >= 1).cast("int").alias("abusive"), (markers >= SEVERE).cast("int").alias("severe"), "toxic")


def score_toxicity(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """Chances of each toxicity category for every document, and whether it is toxic at all.

    Returns ``doc_id``, ``p_abusive``, ``p_severe``, ``p_toxic`` and ``toxic`` for each row
    of the documents. Without labels of both kinds the chances are null and nothing is toxic.
    """
    categories = ["abusive", "severe", "toxic"]
    models = fit_chain(with_categories(docs, labels), categories)
    scored = predict_chain(docs.select("doc_id", "text"), categories, models)
    return scored.drop("text").withColumn("toxic", F.coalesce(F.col("p_toxic") >= limit, F.lit(False)))
