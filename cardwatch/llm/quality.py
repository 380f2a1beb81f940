"""Text quality without hand-made labels.

Heuristic labellers vote on each document. Expectation-maximisation finds how far each can
be trusted from how their votes agree, and the posterior labels train a linear scorer on
hashed word shapes, which then judges every document. A vote against a text for its
repetition settles its label.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.components import stored

#: Documents that the linear scorer is fitted on, about; labeller statistics cover all documents.
TRAINING_DOCS = 20_000
#: Hash buckets of the scorer.
BUCKETS = 1 << 12
#: Right votes that each labeller is credited with, as a share of the documents.
TRUST = 0.001
#: Words within which repetition is judged, as the share of distinct words falls with the length of any text.
WINDOW = 2000
LABELLERS = ["symbols", "capitals", "sentences", "repetition", "alphabetic"]


def _distinct_words(words: Column) -> Column:
    """Number of distinct words; a text of more than ``WINDOW`` is cut into windows of equal size whose numbers are added up."""
    n = F.array_size(words)
    size = F.ceil(n / F.ceil(n / WINDOW)).cast("int")
    each = F.transform(F.sequence(F.lit(1), n, size), lambda start: F.array_size(F.array_distinct(F.slice(words, start, size))))
    return F.when(n <= WINDOW, F.array_size(F.array_distinct(words))).otherwise(
        F.aggregate(each, F.lit(0), lambda total, found: total + found))


def _with_votes(docs: DataFrame, text: Column) -> DataFrame:
    """Add a column ``_vote_*`` for each of ``LABELLERS``: 1 for prose, -1 for junk, 0 for no opinion."""
    docs = docs.withColumn("_text", text).withColumn("_words", F.split("_text", r"\s+"))
    kept = lambda drop: F.length(F.regexp_replace("_text", drop, ""))
    docs = docs.withColumns({
        "_n": F.array_size("_words"), "_distinct": _distinct_words(F.col("_words")), "_length": F.length("_text"),
        "_letters": kept(r"[^\p{L}]+"), "_capitals": kept(r"[^\p{Lu}]+"), "_odd": kept(r"[\p{L}\p{N}\s.,;:'\"()-]+"),
        "_stops": F.regexp_count("_text", F.lit(r"[.!?…](?=\s|$)"))})

    def vote(least: int, good: Column, bad: Column) -> Column:
        return F.when(F.col("_n") < least, 0).when(good, 1).when(bad, -1).otherwise(0)

    share = lambda part, whole: F.try_divide(part, whole)
    symbols, capital = share("_odd", "_length"), share("_capitals", "_letters")
    repeat, alphabetic = share("_distinct", "_n"), share("_letters", "_length")
    return docs.withColumns({
        "_vote_symbols": vote(3, symbols < 0.02, symbols > 0.06),
        "_vote_capitals": vote(3, capital < 0.15, capital > 0.4),
        "_vote_sentences": vote(30, F.col("_n") < 40 * F.col("_stops"), F.col("_n") > 80 * F.col("_stops")),
        "_vote_repetition": vote(50, repeat > 0.45, repeat < 0.3),
        "_vote_alphabetic": vote(3, alphabetic > 0.75, alphabetic < 0.6)}).drop(
            "_words", "_n", "_distinct", "_length", "_letters", "_capitals", "_odd", "_stops")


def fit_label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of prose for each distinct pattern of votes (rows of -1, 0, 1), which ``counts`` documents share.

    Expectation-maximisation over a hidden label and each labeller's chances of either vote
    given it (Dawid and Skene 1979); no opinion says nothing. It starts from the mean vote,
    and one vote for junk weighs more there than one for prose, as junk shows in few ways.
    Each labeller is given some right votes in advance, so the two labels can't change places.
    """
    prose = np.where((votes < 0).any(axis=1), 0.1 + 0.3 * (votes > 0).mean(axis=1), 0.9)
    for _ in range(rounds):
        log = np.zeros((2, len(votes)))
        for label, weight in enumerate(((1 - prose) * counts, prose * counts)):
            log[label] = np.log(weight.sum() + 1)
            for column in votes.T:
                trust = np.array([1 - label, label]) * TRUST * counts.sum()
                chance = np.bincount(column + 1, weight, 3)[[0, 2]] + trust + 1
                against, pro = np.log(chance / chance.sum())
                log[label] += np.select([column < 0, column > 0], [against, pro])
        before, prose = prose, 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
        if np.abs(prose - before).max() < 1e-9:
            break
    return prose


def _shapes(text: Column) -> Column:
    """Words with runs of small letters, capitals and digits as one sign each."""
    for pattern, sign in ((r"\p{Lu}{2,}", "AA"), (r"[\p{L}&&[^\p{Lu}]]+", "a"), (r"\p{N}+", "0")):
        text = F.regexp_replace(text, pattern, sign)
    return F.split(text, r"\s+")


def _features(voted: DataFrame) -> DataFrame:
    """Add ``_features``: which hashed word shapes a text has, and the labellers' votes."""
    votes = F.array_compact(F.array(*(F.when(F.col(f"_vote_{n}") != 0, F.concat(F.lit(n), F.col(f"_vote_{n}").cast("string")))
                                      for n in LABELLERS)))
    return HashingTF(inputCol="_seen", outputCol="_features", numFeatures=BUCKETS, binary=True).transform(
        voted.withColumn("_seen", F.concat(_shapes(F.col("_text")), votes)))


def score_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  limit: float = 0.5) -> DataFrame:
    """Add ``quality``, the probability that a text is prose, and ``keep``, whether it reaches ``limit``.

    Votes are counted over all documents. The scorer is fitted on the documents whose hashed
    id falls into a share of the table that holds about ``TRAINING_DOCS`` of them. An empty
    or null text says nothing: its quality is null and it isn't kept. Where all documents
    get one label, that label is the score. Rows that repeat an id are scored each.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    names = [f"_vote_{name}" for name in LABELLERS]
    patterns = _with_votes(docs, text).groupBy(*names).count().collect()
    blank = F.length(F.trim(F.regexp_replace(text, r"\s+", " "))) == 0
    if not patterns:
        return docs.withColumns({"quality": F.lit(None).cast("double"), "keep": F.lit(False)})
    seen, counts = np.array([r[:-1] for r in patterns], int), np.array([r[-1] for r in patterns], float)
    # Repeated prose passes all other labellers, so their agreement can't tell how far this one is right.
    prose = np.where(seen[:, LABELLERS.index("repetition")] < 0, 0, fit_label_model(seen, counts))
    spark = docs.sparkSession
    labels = spark.createDataFrame([(*map(int, v), float(p)) for v, p in zip(seen, prose)],
                                   ", ".join(f"{n} int" for n in names) + ", prose double")
    share = min(1.0, TRAINING_DOCS / counts.sum())
    sample = docs.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < int(share * 1_000_000))
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("prose").alias("weight")),
                             F.struct(F.lit(0.0).alias("label"), (1 - F.col("prose")).alias("weight"))))
    training = stored(_features(_with_votes(sample, text).join(F.broadcast(labels), names))
                      .select("_features", both.alias("l")).select("_features", "l.*").where("weight > 0.001"))
    kinds = [r[0] for r in training.select("label").distinct().collect()]
    if len(kinds) < 2:
        score = F.lit(float(kinds[0]) if kinds else None).cast("double")
        scored = docs
    else:
        model = LogisticRegression(weightCol="weight", featuresCol="_features", regParam=1e-3, maxIter=25, probabilityCol="_chance",
                                   predictionCol="_predicted", rawPredictionCol="_raw").fit(training)
        scored = model.transform(_features(_with_votes(docs, text)))
        score = vector_to_array("_chance")[1]
    return (scored.withColumn("quality", F.when(~blank, score))
            .withColumn("keep", F.coalesce(F.col("quality") >= limit, F.lit(False)))
            .select(*docs.columns, "quality", "keep"))
