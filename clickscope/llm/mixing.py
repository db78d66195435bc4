"""Mix sources to target weights without sorting documents.

Every document has a fixed hash. A source takes all documents whose hash lies
below its threshold, so a larger budget always holds the smaller one's
documents. The threshold is found from a histogram of words by source and hash
bucket: the bucket in which the running sum passes the budget is refined by the
next digits of the hash, and only that bucket's documents are summed again.

The target of a source can be shared out once more among groups of its documents,
such as languages: by the square root of their words, so rare ones gain.
"""

from __future__ import annotations

from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.common import WORD, checkpointed, read_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
_HASH_BITS = 60
_LEVEL_BITS = 12


def share_out(
    sizes: dict[str | None, int], weights: dict[str | None, float], most: float, total: float | None = None
) -> dict[str | None, float]:
    """Targets that add up to ``total`` (all words by default), by weight, none above
    ``most`` times its source's size; what a full source cannot take goes to the others."""
    targets, open_ = {}, {s for s in sizes if sizes[s] > 0}
    rest = float(sum(sizes.values()) if total is None else total)
    while open_:
        all_ = sum(weights[s] for s in open_)
        full = {s for s in open_ if rest * weights[s] / all_ > most * sizes[s]} if all_ else open_
        if not full:
            return dict.fromkeys(sizes, 0.0) | targets | {s: rest * weights[s] / all_ for s in open_}
        for s in full:
            targets[s] = float(most * sizes[s]) if all_ else 0.0
            rest -= targets[s]
        open_ -= full
    return dict.fromkeys(sizes, 0.0) | targets


def sized(docs: DataFrame, within: str | None = None) -> DataFrame:
    """(doc_id, source, part, size, hash): words and hash of every document;
    ``part`` is its value of the column ``within``."""
    return docs.select(
        "doc_id",
        "source",
        (F.col(within) if within else F.lit(None)).cast("string").alias("part"),
        F.when(F.col("text").isNull(), 0).otherwise(F.regexp_count("text", F.lit(WORD))).cast("long").alias("size"),
        document_hash().alias("hash"),
    )


def document_hash() -> F.Column:
    return F.xxhash64("doc_id", "text").bitwiseAND((1 << _HASH_BITS) - 1)


def mixing_plan(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """A row per source and part: of, of_part, source_size, target, copies, threshold.

    A document is taken ``copies`` times, and once more if its hash is below
    ``threshold``. ``weights`` repeat over the sources in code point order, null
    last; the parts of a source share its target. ``documents`` comes from
    ``sized``; of it, only sums per source and part reach the driver. Sources
    without words have target 0.
    """
    spark = documents.sparkSession
    parts: dict[str | None, dict[str | None, int]] = {}
    for r in documents.groupBy("source", "part").agg(F.sum("size")).collect():
        parts.setdefault(r[0], {})[r[1]] = r[2]
    sizes = {s: sum(inside.values()) for s, inside in parts.items()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = share_out(sizes, dict(zip(order, cycle(weights))), most)
    plan, open_ = {}, []
    for s in order:
        roots = {p: n**0.5 for p, n in parts[s].items()}
        shares = share_out(parts[s], roots, most, targets[s]) if len(roots) > 1 else dict.fromkeys(roots, targets[s])
        for p, n in parts[s].items():
            copies = min(most, int(shares[p] // n)) if n else 0
            plan[s, p] = [n, shares[p], copies, 0]
            budget = shares[p] - copies * n
            if budget > 0:
                open_.append((s, p, 0, budget))
    kind = documents.schema["source"].dataType.simpleString()
    for level in range(1, _HASH_BITS // _LEVEL_BITS + 1):
        if not open_:
            break
        shift = _HASH_BITS - level * _LEVEL_BITS
        state = _local_table(spark, open_, f"of {kind}, of_part string, prefix bigint, budget double")
        histogram = (
            documents.join(F.broadcast(state), belongs(documents, state))
            .where(F.shiftright("hash", shift + _LEVEL_BITS) == F.col("prefix"))
            .groupBy("source", "part", "budget", F.shiftright("hash", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        )
        upto = F.sum("words").over(Window.partitionBy("source", "part").orderBy("bucket"))
        passed = (
            histogram.withColumn("upto", upto)
            .where("upto > budget")
            .groupBy("source", "part", "budget")
            .agg(F.min(F.struct("bucket", "upto", "words", "low", "high")).alias("b"))
            .select("source", "part", "budget", "b.*")
            .collect()
        )
        crossed = {(r.source, r.part): r for r in passed}
        still = []
        for s, p, _, budget in open_:
            r = crossed.get((s, p))
            if r is None:  # rounding left a budget of all words
                plan[s, p][3] = 1 << _HASH_BITS
            elif r.low == r.high:  # documents of one hash stay together: the nearer side
                plan[s, p][3] = r.low + (budget - (r.upto - r.words) > r.words / 2)
            else:
                still.append((s, p, r.bucket, budget - (r.upto - r.words)))
        open_ = still
    return _local_table(
        spark,
        [(*key, *row) for key, row in plan.items()],
        f"of {kind}, of_part string, source_size bigint, target double, copies int, threshold bigint",
    )


def _local_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows as a table, sent as Arrow so that no Python worker has to start for them."""
    names = [part.split()[0] for part in schema.split(", ")]
    return spark.createDataFrame(pa.table({c: pa.array([r[i] for r in rows]) for i, c in enumerate(names)}), schema)


def belongs(documents: DataFrame, plan: DataFrame) -> F.Column:
    return documents.source.eqNullSafe(plan.of) & documents.part.eqNullSafe(plan.of_part)


def mix(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS, within: str | None = None
) -> DataFrame:
    """``docs`` in the mixture: each row as often as the mixture takes it, which
    may be never. The columns are those of ``docs``.

    With ``within``, such as the language, each source's target is shared out
    among that column's values.
    """
    plan = mixing_plan(checkpointed(sized(docs, within)), weights, most)
    copies = F.col("copies") + (document_hash() < F.col("threshold")).cast("int")
    same = docs.source.eqNullSafe(plan.of)
    if within:
        same &= docs[within].cast("string").eqNullSafe(plan.of_part)
    return (
        docs.join(F.broadcast(plan.select("of", "of_part", "copies", "threshold")), same)
        .select(*(docs[c] for c in docs.columns), F.explode(F.array_repeat(F.lit(1), copies)).alias("_copy"))
        .drop("_copy")
    )


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mixture takes."""
    documents = checkpointed(sized(read_table(spark, tables_dir, "documents")))
    plan = mixing_plan(documents)
    copies = F.col("copies") + (F.col("hash") < F.col("threshold")).cast("int")
    return documents.join(F.broadcast(plan), belongs(documents, plan)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken")
    )
