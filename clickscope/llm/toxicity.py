"""Toxicity of texts by a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, reporting verb or other.
Small transducers rewrite these symbols: an insult after a target becomes a
targeted one, after a negation a negated one, after a reporting verb a
reported one. An insult or threat that comes before its target waits for it and
then weighs as much as after it. Composed into one machine, they read each
clause once and add what its matches weigh. A text is toxic from a sum of 1: one
attack on a target reaches it alone, an isolated, denied or quoted insult doesn't.

Labelled texts teach insults on top of a short list, and the weight of each kind
of match within the range that keeps this meaning.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Set
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.common import id_fold, labelled_texts, read_table, stored
from clickscope.llm.simhash import with_fingerprint

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "itgnro"
TARGETED_INSULT, TARGETED_THREAT, DENIED, REPORTED = "ITDR"

#: Words of the grammar in English, German, French and Spanish.
WORDS = {
    INSULT: "idiot moron scum loser bastard idiotin dummkopf arschloch imbécile connard salaud idiota imbécil cabrón",
    THREAT: "kill hurt destroy strangle töten umbringen vernichten tuer frapper matar destruir",
    TARGET: "you your u du dich dir euch tu toi vous tú usted ustedes eres",
    NEGATION: "not never no isn aren nicht kein keine nie pas jamais nunca",
    REPORT: "said says wrote called claimed sagte schrieb nannte behauptete dit écrit dijo escribió llamó",
}
#: What each rewritten symbol adds to a text's sum before labels change it. A threat
#: counts only with a target.
WEIGHTS = {INSULT: 0.75, TARGETED_INSULT: 1.5, TARGETED_THREAT: 2.0, DENIED: 0.3, REPORTED: 0.5}
#: Least and largest weight that labels can give it.
RANGES = {INSULT: (0.2, 0.9), TARGETED_INSULT: (1.1, 2.0), TARGETED_THREAT: (1.1, 3.0), DENIED: (0.05, 0.3), REPORTED: (0.1, 0.5)}
#: How steeply the score rises around a sum of 1.
STEEPNESS = 4.0
#: What an insult or threat becomes with a target at most so many words away.
TARGETED, TARGET_REACH = {INSULT: TARGETED_INSULT, THREAT: TARGETED_THREAT}, 4

#: Labelled texts of each class to learn from, about.
TEXTS_PER_CLASS = 4000
#: Least number of toxic texts with a learned insult. So the labelled texts bound
#: how many insults can be learned.
LEAST_TEXTS = 5
#: How much more frequent in toxic texts they must be at least, with 95 % confidence
#: (one-sided, in standard deviations).
LEAST_RATIO, CONFIDENCE = 10.0, 1.645
#: Texts of a class whose fingerprints differ in so few of 64 bits are near copies;
#: unrelated texts differ in about half of them.
COPY_BITS = 12

_CLAUSE = re.compile(r"[.!?;:\n]+").split
_LETTERS = re.compile(r"[^\W\d_]+").findall

Machine = dict[tuple[object, str], tuple[object, str, float]]  # (state, read) -> (state, write, weight)


def within(trigger: str, reach: int, changes: dict[str, str]) -> Machine:
    """Rewrites symbols by ``changes`` up to ``reach`` words after ``trigger``
    (0: up to the clause's end). State 0 is the start."""
    symbols = {*WORDS, OTHER, *WEIGHTS, *changes, trigger}
    machine = {}
    for left in range(max(reach, 1) + 1):
        for symbol in symbols:
            after = left if reach == 0 else max(left - 1, 0)
            machine[left, symbol] = (after, changes.get(symbol, symbol) if left else symbol, 0.0)
        machine[left, trigger] = (max(reach, 1), trigger, 0.0)
    return machine


def awaiting(trigger: str, reach: int, weights: dict[str, float]) -> Machine:
    """Copies symbols; ``trigger`` adds the ``weights`` of those up to ``reach``
    words before it, of each once. A state holds what waits, the oldest first;
    the start is all zeros."""
    machine = {}
    for waiting in product({0.0, *weights.values()}, repeat=reach):
        for symbol in {*WORDS, OTHER, *WEIGHTS}:
            machine[waiting, symbol] = ((*waiting[1:], weights.get(symbol, 0.0)), symbol, 0.0)
        machine[waiting, trigger] = ((0.0,) * reach, trigger, sum(waiting))
    return machine


def weigh(weights: dict[str, float]) -> Machine:
    """Copies symbols and adds their weights."""
    return {(0, s): (0, s, weights.get(s, 0.0)) for s in {*WORDS, OTHER, *WEIGHTS}}


def compose(first: Machine, second: Machine) -> Machine:
    """The machine that feeds what ``first`` writes to ``second``."""
    states = {state for state, _ in second}
    return {
        ((a, b), read): ((to_a, second[b, wrote][0]), second[b, wrote][1], weight + second[b, wrote][2])
        for (a, read), (to_a, wrote, weight) in first.items()
        for b in states
    }


def reachable(machine: Machine, start: object) -> Machine:
    """The part of ``machine`` that words can reach, its states numbered from 0,
    the start."""
    numbers, states, part = {start: 0}, [start], {}
    for state in states:
        for symbol in (*WORDS, OTHER):
            to, wrote, weight = machine[state, symbol]
            if to not in numbers:
                numbers[to] = len(numbers)
                states.append(to)
            part[numbers[state], symbol] = (numbers[to], wrote, weight)
    return part


def clause_machine(weights: dict[str, float]) -> Machine:
    """The composed grammar with a weight for each key of ``WEIGHTS``; state 0 is
    the start."""
    harm = (INSULT, THREAT)
    machine, start = within(NEGATION, 3, dict.fromkeys(harm, DENIED)), 0
    late = {x: weights[to] - weights.get(x, 0.0) for x, to in TARGETED.items()}
    for part, begin in (
        (within(REPORT, 0, dict.fromkeys(harm, REPORTED)), 0),
        (within(TARGET, TARGET_REACH, TARGETED), 0),
        (awaiting(TARGET, TARGET_REACH, late), (0.0,) * TARGET_REACH),
        (weigh(weights), 0),
    ):
        machine, start = compose(machine, part), (start, begin)
    return reachable(machine, start)


class ToxicityGrammar:
    """The grammar with a set of insults and the weights of its matches."""

    def __init__(self, insults: Set[str] = frozenset(), weights: dict[str, float] = WEIGHTS):
        self.symbols = {w: s for s, words in WORDS.items() for w in words.split()}
        self.symbols.update(dict.fromkeys(insults, INSULT))
        self.harmful = {w for w, s in self.symbols.items() if s in (INSULT, THREAT)}
        self.machine = clause_machine(weights)

    def total(self, text: str) -> float:
        """Sum of the weights of all clauses."""
        total = 0.0
        for clause in _CLAUSE(text.lower()):
            words = _LETTERS(clause)
            if self.harmful.isdisjoint(words):
                continue
            state = 0
            for word in words:
                state, _, weight = self.machine[state, self.symbols.get(word, OTHER)]
                total += weight
        return total

    def score(self, text: str | None) -> float:
        """From 0 to 1, and 0.5 at a sum of 1; 0 for a null or empty text."""
        total = self.total(text or "")
        return 1 / (1 + total**-STEEPNESS) if total > 0 else 0.0


def without_copies(texts: DataFrame) -> DataFrame:
    """``texts`` (text, y) with one of each class's near copies, stored.

    Copies are no further evidence: a chance word of a toxic text that was copied
    often would look like an insult. Only fingerprints leave the tasks.
    """
    rows = texts.withColumn("doc_id", F.xxhash64("text", "y")).dropDuplicates(["doc_id"])
    rows = stored(rows, "toxic-texts")
    found = sorted(map(tuple, with_fingerprint(rows).join(rows.select("doc_id", "y"), "doc_id").select("y", "fp", "doc_id").collect()))
    ys, fps, ids = np.array(found, np.int64).reshape(-1, 3).T
    new = np.ones(len(ids), bool)
    for i in range(len(ids)):
        if new[i]:
            new[i + 1 :] &= (np.bitwise_count((fps[i + 1 :] ^ fps[i]).view(np.uint64)) > COPY_BITS) | (ys[i + 1 :] != ys[i])
    kept = rows.sparkSession.createDataFrame([(i,) for i in ids[new].tolist()], "doc_id bigint")
    return rows.join(F.broadcast(kept), "doc_id").select("text", "y")


def _learned_insults(counts: DataFrame, toxic: Column, clean: Column) -> set[str]:
    """Words surely far more frequent in toxic texts.

    What counts is the lower confidence bound (Wilson's) of a word's toxic share.
    So a rare word needs the same few dozen texts however many are labelled, and
    a chance word of few texts stays out.
    """
    texts = counts.where("word is null").agg(F.sum(toxic), F.sum(clean)).first()
    n, z2 = toxic + clean, CONFIDENCE**2
    spread = CONFIDENCE * F.sqrt(toxic * clean / n + z2 / 4)
    least = (toxic + z2 / 2 - spread) / (n + z2)
    ratio = least / (1 - least) * ((texts[1] or 0) / max(1, texts[0] or 0))
    telling = counts.where(F.col("word").isNotNull() & (toxic >= LEAST_TEXTS) & (ratio >= LEAST_RATIO))
    return {r.word for r in telling.select("word").collect()}


def fit_weights(matches: np.ndarray, toxic: np.ndarray, share: float) -> dict[str, float]:
    """The weights, within ``RANGES``, whose scores are likeliest for labelled texts.

    ``matches`` has a row for each text and a column for each key of ``WEIGHTS``;
    ``share`` is the toxic share of all labels, which the texts need not keep.
    """
    least, most = np.array([RANGES[x] for x in WEIGHTS]).T
    usual = weights = np.array(list(WEIGHTS.values()))
    counts = np.where(toxic == 1, share / max(1, (toxic == 1).sum()), (1 - share) / max(1, (toxic == 0).sum()))
    found = matches.any(axis=1)
    matches, toxic, counts = matches[found], toxic[found], counts[found] / max(counts[found].sum(), 1e-9)
    for _ in range(2000):
        totals = matches @ weights
        off = counts * (toxic - 1 / (1 + totals**-STEEPNESS)) * STEEPNESS / totals
        weights = np.clip(weights + 0.05 * (off @ matches - 0.01 * (weights - usual)), least, most)
    return dict(zip(WEIGHTS, weights.tolist(), strict=True))


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> ToxicityGrammar:
    """Learn insults and weights from documents that ``labels`` (doc_id, toxic) rates.

    The weights are fitted on matches of insults learned from the other half of
    the texts. Without labels of both classes the short list and ``WEIGHTS`` remain.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")
    sample = without_copies(labelled_texts(docs, labels, "toxic", per_class)).withColumn("half", half)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text, y, side in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found.update((w, 2 * side + y) for w in {None, *_LETTERS(text.lower())})
        words = {}
        for (word, k), n in found.items():
            words.setdefault(word, [0] * 4)[k] = n
        columns = [[n[k] for n in words.values()] for k in range(4)]
        names = ["word", "c0", "t0", "c1", "t1"]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array(c, pa.int64()) for c in columns)], names)

    counts = stored(
        sample.mapInArrow(count, "word string, c0 bigint, t0 bigint, c1 bigint, t1 bigint")
        .groupBy("word")
        .agg(*(F.sum(c).alias(c) for c in ("c0", "t0", "c1", "t1"))),
        "toxic-words",
    )
    c0, t0, c1, t1 = (F.col(c) for c in ("c0", "t0", "c1", "t1"))
    of_other_half = [_learned_insults(counts, *x) for x in ((t1, c1), (t0, c0))]
    # A grammar that weighs one kind of match counts it.
    counters = [[ToxicityGrammar(words, {x: float(x == kind) for x in WEIGHTS}) for kind in WEIGHTS] for words in of_other_half]

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ys, sides = (c.to_pylist() for c in batch.columns)
            found = [[g.total(t) for g in counters[s]] for t, s in zip(texts, sides, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], ["found", "y"])

    matched = sorted((r.y, r.found) for r in sample.mapInArrow(matches, "found array<double>, y int").collect())
    toxic = np.array([y for y, _ in matched])
    if len(set(toxic.tolist())) < 2:
        return ToxicityGrammar()
    share = labels.where(F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0]
    weights = fit_weights(np.array([found for _, found in matched]), toxic, share)
    return ToxicityGrammar(_learned_insults(counts, t0 + t1, c0 + c1), weights)


def toxicity_of(grammar: ToxicityGrammar) -> Column:
    """An expression of ``text``: its toxicity from 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.score(t.as_py()) for t in texts], pa.float64())

    return score("text")


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out by id."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    grammar = learn_toxicity(docs, labels.where(id_fold("doc_id", 5) != 0))
    scored = docs.select(
        "doc_id", F.coalesce(id_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), toxicity_of(grammar).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
