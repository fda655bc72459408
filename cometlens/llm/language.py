"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies come from every labelled document.  The weights are fitted
on a bounded sample of them, in which every language has a share, with follow-the-regularised-leader updates, whose
elastic-net penalties keep most weights at zero.  A temperature fitted on a part
of the sample that training did not see turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = 1 << 15
SAMPLE_ROWS = 4000
# Documents that a rare language has in the sample, if it has as many and there are few languages.
LEAST_ROWS = 100
UNKNOWN = "und"

# Learning rate, its offset, and the penalties on weights' size and square.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
PASSES = 3


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character pairs and triples of a text, with how often each occurs."""
    chars = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "surrogatepass"), "<u4")
    pairs = chars[:-1] * np.uint32(0x9E3779B1) ^ chars[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) ^ chars[2:] * np.uint32(0x27D4EB2F)
    slots = np.concatenate((pairs, triples)) * np.uint32(0x165667B1) >> np.uint32(17)
    counts = np.bincount(slots, minlength=FEATURES)
    used = np.flatnonzero(counts)
    return used, counts[used]


def weighted(used: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF values of length 1."""
    values = (1 + np.log(counts)) * idf[used]
    return values / max(np.sqrt(values @ values), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int) -> np.ndarray:
    """Weights per feature and class after a few passes over (features, values, class)."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(at):
        zs, ns = z[at], n[at]
        return np.where(np.abs(zs) <= L1, 0.0, -(zs - np.sign(zs) * L1) / ((BETA + np.sqrt(ns)) / ALPHA + L2))

    draw = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in draw.permutation(len(rows)):
            used, values, label = rows[i]
            w = weights(used)
            error = softmax(values @ w)
            error[label] -= 1
            gradient = np.outer(values, error)
            step = (np.sqrt(n[used] + gradient**2) - np.sqrt(n[used])) / ALPHA
            z[used] += gradient - step * w
            n[used] += gradient**2
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of scores under which the given labels are most likely."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.02, 5, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def column(self, text: str = "text") -> Column:
        """Language and score of each text, as a struct column."""
        predict = F.pandas_udf(lambda texts: pd.DataFrame([self.predict(t) for t in texts], columns=["lang_pred", "score"]), "lang_pred string, score double")
        return predict(F.col(text))

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        used, counts = ngram_counts(text)
        chances = softmax(weighted(used, counts, self.idf) @ self.weights[used] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for text in batch["text"]:
            total[ngram_counts(text)[0]] += 1
    used = np.flatnonzero(total)
    yield pd.DataFrame({"feature": used, "docs": total[used]})


def _sample_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [ngram_counts(text) for text in batch["text"]]
        yield pd.DataFrame({"lang": batch["lang"], "draw": batch["draw"], "used": [f[0] for f in found], "counts": [f[1] for f in found]})


def sample_quotas(counts: dict[str, int], sample_rows: int) -> dict[str, int]:
    """How many documents of each language to learn from: its share of ``sample_rows``, but a few of every language."""
    least = max(1, min(LEAST_ROWS, sample_rows // len(counts)))
    total = sum(counts.values())
    return {lang: min(n, max(least, -(-sample_rows * n // total))) for lang, n in counts.items()}


def train_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``; rows without text or language are left out.

    The weights are fitted on about ``sample_rows`` documents, and on some more if
    there are rare languages; every labelled language is learned.
    Without any usable row the model knows no language.
    """
    draws = 1 << 30
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang", F.pmod(F.xxhash64("doc_id", "text"), F.lit(draws)).alias("draw"))
    found = labelled.groupBy("lang").agg(F.count("*").alias("docs"), F.min("draw").alias("lowest")).collect()
    if not found:
        return LanguageModel([], np.zeros(FEATURES), np.zeros((FEATURES, 0)), 1.0)
    total = sum(r.docs for r in found)
    idf = np.full(FEATURES, np.log(1 + total))
    for row in labelled.select("text").mapInPandas(_document_frequencies, "feature int, docs long").groupBy("feature").agg(F.sum("docs")).collect():
        idf[row[0]] = np.log((1 + total) / (1 + row[1]))

    quotas = sample_quotas({r.lang: r.docs for r in found}, sample_rows)
    limits = [(r.lang, quotas[r.lang], max(r.lowest, int(min(1, 1.2 * quotas[r.lang] / r.docs) * draws))) for r in found]
    limits = F.broadcast(labelled.sparkSession.createDataFrame(limits, "lang string, quota int, highest long"))
    sample = labelled.join(limits, "lang").where("draw <= highest").select("text", "lang", "draw")
    features = sample.mapInPandas(_sample_features, "lang string, draw long, used array<int>, counts array<int>")
    # The limit for all languages lets Spark drop rows before they are shuffled.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    chosen = features.withColumn("place", place).where(F.col("place") <= max(quotas.values())).join(limits, "lang").where("place <= quota").collect()
    languages = sorted(quotas)
    chosen.sort(key=lambda r: (r.draw, r.lang, r.place))
    rows = [(np.array(r.used), weighted(np.array(r.used), np.array(r.counts), idf), languages.index(r.lang)) for r in chosen]
    # Every fifth document of a language is kept back, so the first ones of each are always learned.
    apart = [len(rows) >= 50 and r.place % 5 == 0 for r in chosen]
    kept_back, learned = [r for r, a in zip(rows, apart) if a], [r for r, a in zip(rows, apart) if not a]
    weights = fit_ftrl(learned, len(languages))
    scores = np.array([values @ weights[used] for used, values, _ in kept_back])
    return LanguageModel(languages, idf, weights, fit_temperature(scores, np.array([label for _, _, label in kept_back], int)))


def fifth(doc_id: Column) -> Column:
    """True for the fifth of the documents that training never sees."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def identify_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Predict each document's language with a model learned from the labelled part of ``docs``.

    Reads ``doc_id``, ``text`` and ``lang`` and ignores other columns.  The model
    learns from documents outside the held-out fifth; predictions use the text
    alone.  A null text, a text without any letter, or a table without usable
    labels gives ``und`` with score 0.  Rows that repeat a ``doc_id`` each get a
    result.  An empty table gives an empty result.

    Returns ``doc_id, held_out, lang_pred, score``.
    """
    model = train_language_model(docs.where(~fifth(F.col("doc_id"))), sample_rows)
    held_out = fifth(F.col("doc_id")).alias("held_out")
    return docs.select("doc_id", held_out, model.column().alias("p")).select("doc_id", "held_out", "p.*")


def with_known_language(docs: DataFrame, min_score: float = 0.3, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` whose language is recognised with at least ``min_score``, unchanged.

    Short texts of a known language can score as low as 0.4, so the default only
    rejects what resembles none.  Rows without any letter go.  If no row is labelled,
    nothing can be judged and all others stay.
    """
    model = train_language_model(docs.where(~fifth(F.col("doc_id"))), sample_rows)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(model.column()["score"] >= min_score)
