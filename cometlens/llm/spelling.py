"""Grouping spelling variants: words that differ by one letter, the rare under the frequent.

Letters are dealt into groups, and a word is a path in a trie whose levels are the
counts of its letters in one group after the other.  One inserted letter raises
one count by one, a deleted letter lowers one, a replaced letter does both or
neither.  So a depth-first search that may leave a word's own path once upward and
once downward reaches every word one edit away; the words at the leaves are then
compared letter by letter.

The top levels of the trie divide the words among tasks.  A crowded branch is dealt
into pieces, and every piece is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cometlens.llm.tables import stored

RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SHORTEST = 5
FEWEST = 3

# A form is found at least this many times as often as its variant.
RATIO = 2

# Levels of the trie, how many of them divide the words among tasks, and the bits
# that a count takes there.
GROUPS = 20
TOP = 3
COUNT_BITS = 21

# Most words of one branch in a task's trie.
BRANCH_WORDS = 20_000

# Words up to this length are compared many at a time.
LETTERS = 32


def word_counts(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """Words of at least ``shortest`` letters found ``fewest`` times or more: ``word, n``."""
    words = docs.select(F.explode(F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(RUN), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


def letter_groups(words: DataFrame, groups: int = GROUPS) -> list[str]:
    """Deal the letters of all words into groups of about equal use.

    The alphabet has under a hundred letters, so their counts are read at once.
    """
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''").groupBy("letter").count().orderBy(F.desc("count"), "letter").collect()
    return ["".join(r.letter for r in letters[i::groups]) for i in range(groups)]


def one_edit_apart(one: list[str], two: list[str], at_one: np.ndarray, at_two: np.ndarray) -> np.ndarray:
    """For pairs of different words, given by their places, whether one inserted, deleted or replaced letter parts them.

    That is so if the letters they share at the start and at the end leave over one
    at most.
    """
    sizes_one, sizes_two = (np.fromiter(map(len, words), np.int64, len(words)) for words in (one, two))
    longest = np.maximum(sizes_one[at_one], sizes_two[at_two])
    fits = np.flatnonzero((longest <= LETTERS) & (np.abs(sizes_one[at_one] - sizes_two[at_two]) <= 1))
    apart, shared = np.zeros(len(at_one), bool), 0
    for turn in (1, -1):
        letters = [np.array([w[::turn].encode("latin-1") for w in words], f"S{LETTERS}").view(np.uint8).reshape(-1, LETTERS) for words in (one, two)]
        differ = letters[0][at_one[fits]] != letters[1][at_two[fits]]
        shared = shared + differ.argmax(axis=1)
    apart[fits] = shared >= longest[fits] - 1
    for i in np.flatnonzero(longest > LETTERS):
        a, b = sorted((one[at_one[i]], two[at_two[i]]), key=len)
        same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        apart[i] = a[same + (len(a) == len(b)) :] == b[same + 1 :]
    return apart


class CountTrie:
    """Words as paths of counts.

    Each level keeps its nodes as sorted keys of parent node and count, so that many
    searches go down together.
    """

    def __init__(self, paths: np.ndarray):
        node, self.levels = np.zeros(len(paths), np.int64), []
        for counts in paths.T:
            keys, node = np.unique(node << 32 | counts, return_inverse=True)
            self.levels.append(keys)
        self.words = np.argsort(node, kind="stable")
        self.ends = np.cumsum(np.bincount(node))

    def reach(self, paths: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of searches and of the words they reach.

        The first two levels are a branch and a piece of it.  Below them, a search may
        take a higher count ``surplus`` times and a lower one ``deficit`` times.
        """
        search, node = np.arange(len(paths)), np.zeros(len(paths), np.int64)
        for level, (counts, keys) in enumerate(zip(paths.T, self.levels)):
            more, fewer = np.flatnonzero(surplus * (level > 1)), np.flatnonzero(deficit * (level > 1))
            step = np.repeat([0, 1, -1], [len(search), len(more), len(fewer)])
            way = np.concatenate([np.arange(len(search)), more, fewer])
            wanted = counts[search[way]] + step
            wanted = np.where(wanted < 0, -1, node[way] << 32 | wanted)
            found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            there = keys[found] == wanted
            way, step, node = way[there], step[there], found[there]
            search, surplus, deficit = search[way], surplus[way] - (step > 0), deficit[way] - (step < 0)
        sizes = np.diff(self.ends, prepend=0)[node]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.repeat(search, sizes), self.words[np.repeat(self.ends[node] - sizes, sizes) + within]


def _branches_to_search(top: int) -> Column:
    """A word's own branch and those after it that it may reach, with what is left to spend.

    Of two words in different branches only one searches for the other: the one whose
    first differing count is lower.
    """
    visit = lambda branch, surplus, deficit: F.struct(branch.alias("branch"), F.lit(surplus).alias("surplus"), F.lit(deficit).alias("deficit"))
    step = lambda level: 1 << COUNT_BITS * (top - 1 - level)
    own, fewer = F.col("branch"), lambda j: F.when(F.get("counts", F.lit(j)) > 0, F.col("branch") - step(j))
    return F.array(visit(own, 1, 1), *(visit(own + step(i), 0, 1) for i in range(top)), *(visit(fewer(j) + step(i), 0, 0) for i in range(top) for j in range(i + 1, top)))


def near_words(words: DataFrame, groups: int = GROUPS, top: int = TOP, branch_words: int = BRANCH_WORDS) -> DataFrame:
    """All pairs of words one edit apart, both ways round: ``word, near, near_n``.

    ``words`` has distinct words and their number ``n``.
    """
    letters = letter_groups(words, groups)
    counts = F.array(*(F.length("word") - F.length(F.translate("word", group, "")) if group else F.lit(0) for group in letters))
    words = stored(words.select("word", "n", counts.alias("counts")), "letter-counts")
    branch = sum(F.get("counts", F.lit(level)).cast("long") * (1 << COUNT_BITS * (top - 1 - level)) for level in range(top))
    words = words.withColumn("branch", branch)
    branches = words.groupBy("branch").agg(F.ceil(F.count("*") / branch_words).cast("int").alias("pieces"))
    visits = words.select("word", "n", "counts", F.explode(_branches_to_search(top)).alias("v")).select("word", "n", "counts", "v.*")
    visits = visits.join(branches, "branch").withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).withColumn("visits", F.lit(True))
    homes = words.join(branches, "branch").withColumn("piece", F.pmod(F.xxhash64("word"), F.col("pieces")).cast("int"))
    homes = homes.withColumns({"surplus": F.lit(0), "deficit": F.lit(0), "visits": F.lit(False)})
    rows = homes.unionByName(visits).select("branch", "piece", "visits", "word", "n", "counts", "surplus", "deficit")
    rows = rows.repartition("branch", "piece").sortWithinPartitions("branch", "piece", "visits")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None  # words of the branch that the last batch ended in
        for batch in batches:
            if not len(batch):
                continue
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            paths = np.hstack([rows[["branch", "piece"]].to_numpy(), np.stack(rows["counts"])[:, top:]]).astype(np.int64)
            visits = rows["visits"].to_numpy()
            kept = rows[~visits & (paths[:, :2] == paths[-1, :2]).all(axis=1)]
            homes, asking = rows[~visits], rows[visits]
            if not len(homes) or not len(asking):
                continue
            surplus, deficit = asking["surplus"].to_numpy(), asking["deficit"].to_numpy()
            one, two = CountTrie(paths[~visits]).reach(paths[visits], surplus, deficit)
            words, others = asking["word"].to_numpy(object), homes["word"].to_numpy(object)
            # two words of one branch search for each other, and each for itself
            once = ~(surplus & deficit).astype(bool)[one] | (words[one] < others[two])
            one, two = one[once], two[once]
            near = one_edit_apart(words.tolist(), others.tolist(), one, two)
            one, two = one[near], two[near]
            found = {
                "word": np.concatenate([words[one], others[two]]),
                "near": np.concatenate([others[two], words[one]]),
                "near_n": np.concatenate([homes["n"].to_numpy()[two], asking["n"].to_numpy()[one]]),
            }
            yield pd.DataFrame(found)

    return rows.mapInPandas(search, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: ``word, root`` for words that have a form.

    Forms are ever more frequent, so there are no circles.  Every step doubles the
    distance covered.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "forms")
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST, ratio: int = RATIO, branch_words: int = BRANCH_WORDS) -> DataFrame:
    """Group the words of all documents by spelling.

    Reads ``text`` and ignores other columns.  Words are runs of Latin letters up to
    U+00FF, with A-Z in lower case, in texts of any length; a null text has none.
    Words shorter than ``shortest`` letters or rarer than ``fewest`` are left out.
    Repeated rows count as often as they occur.  An empty table gives an empty result.

    Returns for each word: ``form``, the most frequent word one edit away (of equal
    ones the first in code-point order) if it is at least ``ratio`` times as
    frequent, else null; ``root``, the last form reached from it; its number ``n``;
    ``n_near``, how many words are one edit away; and ``form_n``.
    """
    words = stored(word_counts(docs, shortest, fewest), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rarer"), F.col("near")))
    near = near_words(words, branch_words=branch_words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rarer") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.rarer")).alias("form_n")
    )
    found = stored(found, "near-words")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
