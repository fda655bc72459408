"""Licence and rights notices in documents, by ordered signature rules.

A text becomes words joined by single spaces.  Texts without any keyword stop
there.  In the others, every anchor word opens a short stretch of words in which
only that anchor's rules are tried.  Detections inside a longer one, or
overlapping a neighbour of better priority, are suppressed.

All of it runs in Spark's own functions; only a row per detection is shuffled.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cometlens.llm.license_rules import KEYWORDS, PHRASES, license_rules

NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The longest signature has fewer words than this.
STRETCH = 32


def _rules_by_anchor() -> dict[str, list[dict]]:
    rules: dict[str, list[dict]] = {}
    phrases = [(phrase, label, 0, 1.0) for phrase, label in PHRASES.items()]
    for pattern, label, priority, confidence in phrases + license_rules():
        rule = {"pattern": f"(?i)^{pattern}(?= |$)", "label": label, "priority": priority, "confidence": confidence}
        rules.setdefault(pattern.split(" ")[0], []).append(rule)
    return rules


def license_detections(docs: DataFrame) -> DataFrame:
    """One row per detection, and one with null detection columns for a document without any.

    Reads ``doc_id`` and ``text`` and ignores other columns; a null text has no
    words.  Returns ``doc_id, copy, n_words, start, stop, label, priority,
    confidence``; ``start`` and ``stop`` count words from 0, ``priority`` 0 marks
    the fixed phrases, ``copy`` tells apart rows that repeat a ``doc_id``.
    """
    rules = _rules_by_anchor()
    rule = "array<struct<pattern:string,label:string,priority:int,confidence:double>>"
    by_anchor = F.from_json(F.lit(json.dumps(rules)), f"map<string,{rule}>")
    anchors = F.array(*map(F.lit, rules))

    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), NO_WORD, " "))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("copy"), plain.alias("plain"))
    spaces = F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit("")))
    rows = rows.select(
        "doc_id",
        "copy",
        F.when(F.col("plain") == "", 0).otherwise(spaces + 1).cast("long").alias("n_words"),
        F.when(F.col("plain").rlike(rf"(?i)(?:^| )(?:{KEYWORDS})(?: |$)"), F.split("plain", " ")).alias("words"),
    )

    def tried(place):
        stretch = F.array_join(F.slice("words", place["start"] + 1, STRETCH), " ")
        return F.filter(
            F.transform(
                F.element_at(by_anchor, place["anchor"]),
                lambda r: F.struct(
                    place["start"].alias("start"),
                    F.regexp_substr(stretch, r["pattern"]).alias("found"),
                    r["label"].alias("label"),
                    r["priority"].alias("priority"),
                    r["confidence"].alias("confidence"),
                ),
            ),
            lambda d: d["found"].isNotNull(),
        )

    places = F.filter(
        F.transform("words", lambda w, i: F.struct(i.alias("start"), F.lower(w).alias("anchor"))),
        lambda p: F.array_contains(anchors, p["anchor"]),
    )
    found = rows.select("doc_id", "copy", "n_words", F.explode_outer(F.flatten(F.transform(places, tried))).alias("d"))
    return found.select(
        "doc_id",
        "copy",
        "n_words",
        F.col("d.start").cast("long").alias("start"),
        (F.col("d.start") + F.size(F.split("d.found", " "))).cast("long").alias("stop"),
        "d.label",
        "d.priority",
        "d.confidence",
    )


def resolve_overlaps(detections: DataFrame) -> DataFrame:
    """Add ``stands``: false for a detection inside an earlier or longer one, or next to an overlapping one of better priority."""
    in_order = Window.partitionBy("doc_id", "copy").orderBy("start", F.col("stop").desc(), "priority", "label")
    reach = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    inside = F.coalesce(reach >= F.col("stop"), F.lit(False))
    beaten_before = (F.lag("stop").over(in_order) > F.col("start")) & (F.lag("priority").over(in_order) < F.col("priority"))
    beaten_after = (F.lead("start").over(in_order) < F.col("stop")) & (F.lead("priority").over(in_order) < F.col("priority")) & (F.lead("stop").over(in_order) > F.col("stop"))
    lost = inside | F.coalesce(beaten_before, F.lit(False)) | F.coalesce(beaten_after, F.lit(False))
    return detections.withColumn("stands", F.col("label").isNotNull() & ~lost)


def license_report(docs: DataFrame) -> DataFrame:
    """Summarise each document's notices.

    The fixed phrases always count; other detections count if they stand.  A
    document without words or notices has zero counts, null places, empty labels
    and score 0.  An empty table gives an empty result.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score, n_detections``, one row per row.
    """
    found = resolve_overlaps(license_detections(docs))
    base = F.col("priority") == 0
    counts = base | F.col("stands")
    names = lambda chosen: F.array_join(F.array_sort(F.collect_set(F.when(chosen, F.col("label")))), ",")
    return (
        found.groupBy("doc_id", "copy")
        .agg(
            F.max("n_words").alias("n_words"),
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("start"))).alias("first_word"),
            F.max(F.when(base, F.col("start"))).alias("last_word"),
            names(base).alias("base_labels"),
            names(counts).alias("labels"),
            F.coalesce(F.max(F.when(counts, F.col("confidence"))), F.lit(0.0)).alias("score"),
            F.count_if(counts).alias("n_detections"),
        )
        .drop("copy")
    )
