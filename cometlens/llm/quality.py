"""Quality of documents by weak supervision.

Simple rules look at a document from different sides.  Each votes for keeping it,
votes against it, or abstains where it has nothing to say.  How often the rules
agree tells how accurate each one is: expectation-maximisation estimates, from the
number of documents with each combination of votes and without any labelled
document, how often a rule is right about good documents and about bad ones.  The
posterior probability of good quality then weighs all votes together, so one rule
alone seldom drops a document.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cometlens.llm.tables import stored

SYMBOLS = re.compile(r"[#*$%&|<>]")
WINDOW = 5

# A document fails without a vote if it has fewer words, or more repeated ones in a hundred.
FEWEST_WORDS = 10
MOST_REPEATED = 20

# Each rule: the measure it reads, good up to the first bound, bad from the second on.
RULES = {
    "symbols": ("symbol_share", 0.05, 0.2),
    "repeated_lines": ("repeated_line_share", 0.1, 0.3),
    "repeated_words": ("repeated_word_share", 0.05, 0.15),
    "capitals": ("capital_share", 0.2, 0.5),
    "exclamations": ("exclamation_share", 0.1, 0.3),
    "commonest_word": ("commonest_word_share", 0.15, 0.3),
    "other_characters": ("other_character_share", 0.12, 0.25),
    "word_length": ("word_length_gap", 3.0, 6.0),
}

# Words of ordinary prose have about this many letters.
USUAL_LENGTH = 6.0

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = [measure for measure, _, _ in RULES.values()]

# What is believed before any document is seen: most documents are good, a rule
# is nearly always right about good ones and finds a third of the bad ones.  Each
# belief weighs as much as this many documents.
FIRST_GOOD = 0.9
FIRST_RIGHT = (0.98, 0.35)
BELIEF = 50.0


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Number of words that lie in a run of ``window`` words found twice or more."""
    if len(words) <= window:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    runs = ids
    for length in range(2, window + 1):  # number the runs of one more word each time
        runs, counts = np.unique(runs[:-1] * len(known) + ids[length - 1 :], return_inverse=True, return_counts=True)[1:]
        if counts.max() == 1:
            return 0
    again = np.flatnonzero(counts[runs] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + window, -1)
    return int((np.cumsum(change) > 0).sum())


def measure(text: str | None) -> tuple:
    """The ``COUNTS`` and ``MEASURES`` of one text; null counts as empty, a measure without a basis is null."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # at ASCII white space only
    if not words:
        return (0,) * len(COUNTS) + (None,) * len(MEASURES)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    n, chars = len(words), len(text) - sum(map(text.count, " \t\n\r\v\f"))
    symbols, repeated_lines, repeated = len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated_words(words)
    letters = re.findall(r"[^\W\d_]+", text)
    n_letters = sum(map(len, letters))
    capitals = sum(map(str.isupper, "".join(letters)))
    return (
        n, chars, symbols, repeated_lines, repeated,
        symbols / n,
        repeated_lines / len(lines) if len(lines) > 1 else None,
        repeated / n if n > WINDOW else None,
        capitals / n_letters if n_letters else None,
        text.count("!") / n,
        Counter(words).most_common(1)[0][1] / n if n >= 20 else None,
        1 - n_letters / chars,
        abs(n_letters / len(letters) - USUAL_LENGTH) if letters else None,
    )


def votes() -> dict:
    """Each rule's vote as a column: 1 for good, -1 for bad, 0 if it abstains."""
    return {
        rule: F.when(F.col(of) <= good, 1).when(F.col(of) >= bad, -1).otherwise(0) for rule, (of, good, bad) in RULES.items()
    }


def vote_weights(right: np.ndarray) -> np.ndarray:
    """What a vote for and a vote against a document add to its log-odds, by rule."""
    about_good, about_bad = right
    return np.array([np.log(about_good / (1 - about_bad)), np.log((1 - about_good) / about_bad)])


def estimate_accuracies(votes: np.ndarray, documents: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, float]:
    """How often each rule's votes are right about good and about bad documents, and the share of good ones.

    ``votes`` has a row for each combination of votes and ``documents`` the number of
    documents that have it.  A vote against a document always counts against it.
    """
    right, good = np.repeat(np.array(FIRST_RIGHT)[:, None], votes.shape[1], axis=1), FIRST_GOOD
    believed = right * BELIEF
    for _ in range(rounds):
        for_it, against_it = vote_weights(right)
        odds = np.log(good / (1 - good)) + (votes > 0) @ for_it + (votes < 0) @ against_it
        chance = 1 / (1 + np.exp(-odds))
        is_good, is_bad = documents * chance, documents * (1 - chance)
        right = (np.array([is_good @ (votes > 0), is_bad @ (votes < 0)]) + believed) / (np.array([is_good @ (votes != 0), is_bad @ (votes != 0)]) + BELIEF)
        right = np.clip(right, [[0.9], [0.15]], 0.999)
        good = float((is_good.sum() + BELIEF * FIRST_GOOD) / (documents.sum() + BELIEF))
    return right, good


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Judge every document by the votes of all rules.

    Reads ``doc_id`` and ``text`` and ignores other columns.  Words are split at
    white space, in texts of any length.  A null, empty or blank text has no words
    and fails.  Rows that repeat a ``doc_id`` are judged on their own.  An empty
    table gives an empty result.

    Returns ``doc_id``, the counts ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words``, ``base_failed`` (too few words or too many repeated ones),
    ``kept``, ``quality`` (the posterior probability of good quality) and ``votes``
    (a map from rule to vote).
    """

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([measure(t) for t in batch["text"]], columns=COUNTS + MEASURES)
            yield rows.astype(dict.fromkeys(MEASURES, float)).assign(doc_id=batch["doc_id"].array)

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), *(f"{m} double" for m in MEASURES)])
    rows = docs.select("doc_id", "text").mapInPandas(lambda b: (r[["doc_id", *COUNTS, *MEASURES]] for r in measured(b)), schema)
    rows = rows.select("doc_id", *COUNTS, *(F.nanvl(m, F.lit(None)).alias(m) for m in MEASURES))
    rows = stored(rows.select("doc_id", *COUNTS, *(v.alias(rule) for rule, v in votes().items())), "quality-votes")

    # at most three votes to the power of the number of rules
    combinations = rows.where("n_words > 0").groupBy(*RULES).count().toPandas()
    cast, documents = combinations[list(RULES)].to_numpy(float), combinations["count"].to_numpy(float)
    right, good = estimate_accuracies(cast, documents)
    weigh = lambda rule, for_it, against_it: F.when(F.col(rule) > 0, for_it).when(F.col(rule) < 0, against_it).otherwise(0.0)
    score = sum(map(weigh, RULES, *vote_weights(right).tolist()), F.lit(math.log(good / (1 - good))))
    quality = F.when(F.col("n_words") > 0, 1 / (1 + F.exp(-score))).otherwise(0.0)
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    named = F.create_map(*(c for rule in RULES for c in (F.lit(rule), F.col(rule))))
    return rows.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (quality >= 0.5)).alias("kept"), quality.alias("quality"), named.alias("votes"))
