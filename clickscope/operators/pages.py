"""Page views, page-flow conversion and page-to-page moves inside sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.functions.numbers import floor_div
from clickscope.functions.times import parse_action_time

DEFAULT_PAGE_FLOW: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7, 8, 9)

# Length in seconds of the time chunks in which a session's rows are ordered.
CHUNK_SECONDS = 60


def flow_pages(spark: SparkSession, flow: Sequence[int]) -> DataFrame:
    """Distinct pages of a flow as a one-column DataFrame."""
    pages = sorted({int(p) for p in flow})
    return spark.createDataFrame([(p,) for p in pages], "page_id bigint")


def flow_steps(spark: SparkSession, flow: Sequence[int]) -> DataFrame:
    """(step, from_page, to_page) for each adjacent pair of a flow, from 1."""
    if len(flow) < 2:
        raise ValueError("a page flow needs at least two pages")
    rows = [(i + 1, int(a), int(b)) for i, (a, b) in enumerate(zip(flow, flow[1:]))]
    return spark.createDataFrame(rows, "step int, from_page bigint, to_page bigint")


def page_view_counts(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Action rows on each page of the flow, 0 for pages never visited."""
    spark = actions.sparkSession
    pages = [int(p) for p in flow]
    views = (
        actions.where(F.col("page_id").isin(pages))
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    return flow_pages(spark, pages).join(views, "page_id", "left").select(
        "page_id", F.coalesce("views", F.lit(0)).cast("long").alias("views")
    )


def page_conversion_rate(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """views(to) / views(from) for each adjacent pair; 0.0 if either is 0.

    Sessions and order play no part, so a rate can exceed 1.
    """
    spark = actions.sparkSession
    views = page_view_counts(actions, flow)
    frm = views.select(F.col("page_id").alias("from_page"), F.col("views").alias("from_views"))
    to = views.select(F.col("page_id").alias("to_page"), F.col("views").alias("to_views"))
    return (
        flow_steps(spark, flow)
        .join(frm, "from_page")
        .join(to, "to_page")
        .select(
            "step",
            "from_page",
            "to_page",
            F.coalesce(
                F.try_divide(F.col("to_views").cast("double"), F.col("from_views")), F.lit(0.0)
            ).alias("rate"),
        )
    )


def conversion_report(rates: DataFrame) -> DataFrame:
    """Fold the rates into ``a_b=r|b_c=r`` in flow order, r to four decimals.

    Rounding is half up. The input has one row per flow step, a number fixed
    by the task, so the single output row is bounded.
    """
    text = F.concat(
        F.col("from_page").cast("string"),
        F.lit("_"),
        F.col("to_page").cast("string"),
        F.lit("="),
        F.round(F.col("rate"), 4).cast("decimal(38,4)").cast("string"),
    )
    return rates.agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("step", text.alias("t")))),
                lambda x: x["t"],
            ),
            "|",
        ).alias("convert_rate")
    )


def ordered_page_rows(actions: DataFrame) -> DataFrame:
    """Rows that take part in page moves: parseable time and a page."""
    return actions.select(
        "session_id", "page_id", parse_action_time().alias("ts")
    ).where(F.col("ts").isNotNull() & F.col("page_id").isNotNull())


def page_keys(rows: DataFrame) -> DataFrame:
    """(session_id, chunk, ts, page_id, n): equal (time, page) rows of a session as one key.

    ``chunk`` numbers the ``CHUNK_SECONDS``-long time slices; ``n`` counts
    the rows collapsed into the key. Counting is combined map-side, so
    repeated rows cost nothing in the shuffle.
    """
    chunk = floor_div(F.unix_seconds("ts"), F.lit(CHUNK_SECONDS)).alias("chunk")
    return rows.groupBy("session_id", chunk, "ts", "page_id").agg(F.count(F.lit(1)).alias("n"))


def page_transitions(actions: DataFrame) -> DataFrame:
    """(session_id, from_page, to_page, moves): each row and the next in its session.

    Rows are ordered by time, then page; repeated rows and self-moves count.
    Equal (time, page) rows of a session are first collapsed into one key
    with a repeat count (map-side combined), as k such rows make k - 1
    self-moves and one move onwards. The keys are then ordered a chunk of
    ``CHUNK_SECONDS`` at a time, so a session holding a large share of all
    rows is spread over many tasks, each sorting at most that many seconds of
    distinct pages. The last key of each chunk is joined to the first key of
    the session's next chunk through a small per-chunk table.

    A session may appear in several rows for the same move; ``moves`` sums
    to the number of transitions.
    """
    keys = page_keys(ordered_page_rows(actions))
    in_chunk = Window.partitionBy("session_id", "chunk").orderBy("ts", "page_id")
    within = keys.select(
        "session_id",
        "chunk",
        "page_id",
        "n",
        F.lead("page_id").over(in_chunk).alias("next_page"),
        (F.row_number().over(in_chunk) == 1).alias("_head"),
    )
    next_heads = within.where("_head").select(
        "session_id",
        "chunk",
        F.lead("page_id").over(Window.partitionBy("session_id").orderBy("chunk")).alias(
            "next_head"
        ),
    )
    to_page = F.coalesce("next_page", "next_head")
    onward = F.when(to_page.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")
    moves = F.inline(
        F.array(
            F.struct(F.col("page_id").alias("to_page"), (F.col("n") - 1).alias("moves")),
            F.struct(to_page.alias("to_page"), onward.alias("moves")),
        )
    )
    return (
        within.join(next_heads, ["session_id", "chunk"], "left")
        .select("session_id", F.col("page_id").alias("from_page"), moves)
        .where(F.col("moves") > 0)
    )


def page_transition_counts(transitions: DataFrame) -> DataFrame:
    """Moves and distinct sessions per (from_page, to_page)."""
    return transitions.groupBy("from_page", "to_page").agg(
        F.sum("moves").cast("long").alias("moves"),
        F.count_distinct("session_id").alias("sessions"),
    )


def session_page_funnel(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Single-jump conversion along a flow using in-session moves.

    rate = moves(from -> to) / ordered rows on ``from``; never above 1.
    """
    spark = actions.sparkSession
    pages = [int(p) for p in flow]
    views = (
        ordered_page_rows(actions)
        .where(F.col("page_id").isin(pages))
        .groupBy(F.col("page_id").alias("from_page"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    moves = (
        page_transitions(actions)
        .where(F.col("from_page").isin(pages) & F.col("to_page").isin(pages))
        .groupBy("from_page", "to_page")
        .agg(F.sum("moves").alias("moves"))
    )
    return (
        flow_steps(spark, pages)
        .join(moves, ["from_page", "to_page"], "left")
        .join(views, "from_page", "left")
        .select(
            "step",
            "from_page",
            "to_page",
            F.coalesce("moves", F.lit(0)).cast("long").alias("moves"),
            F.coalesce(
                F.try_divide(F.col("moves").cast("double"), F.col("views")), F.lit(0.0)
            ).alias("rate"),
        )
    )


# Chunks whose state maps are composed together before a session's are.
CHUNKS_PER_GROUP = 1024


def _advance(flow: Column, length: int, state: Column, page: Column, times: Column) -> Column:
    """State after seeing ``page`` ``times`` times in a row, from ``state``.

    A state is the number of flow steps matched so far; a page moves it on
    when it is the next step's page.
    """
    return F.aggregate(
        F.sequence(F.lit(1), times),
        state,
        lambda s, _: F.when(
            (s < F.lit(length)) & (F.element_at(flow, s + 1) == page), s + 1
        ).otherwise(s),
    )


def _compose(maps: Column, length: int) -> Column:
    """Apply state maps (arrays indexed by state) in order, as one map."""
    identity = F.sequence(F.lit(0), F.lit(length))
    return F.aggregate(
        maps,
        identity,
        lambda acc, m: F.transform(acc, lambda s: F.element_at(m, s + 1)),
    )


def session_flow_depth(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """(session_id, depth): how many leading steps of ``flow`` a session visits in order.

    Rows are ordered by time, then page, as for page moves; other pages may
    come in between. Only rows on flow pages matter. Each time chunk of a
    session becomes a map from the state before it to the state after it
    (built from at most ``CHUNK_SECONDS`` x flow-pages distinct keys); maps
    are composed per group of ``CHUNKS_PER_GROUP`` chunks and then per
    session, so no step gathers more than a bounded number of entries, however
    many rows one session has. Sessions without any flow page are absent.
    """
    pages = [int(p) for p in flow]
    length = len(pages)
    flow_col = F.array(*[F.lit(p).cast("bigint") for p in pages])
    keys = page_keys(ordered_page_rows(actions).where(F.col("page_id").isin(pages)))
    # A key repeated more often than the flow is long moves no further.
    times = F.least(F.col("n"), F.lit(length)).cast("int")
    per_chunk = keys.groupBy("session_id", "chunk").agg(
        F.array_sort(F.collect_list(F.struct("ts", "page_id", times.alias("k")))).alias("_keys")
    )
    chunk_map = F.transform(
        F.sequence(F.lit(0), F.lit(length)),
        lambda s0: F.aggregate(
            F.col("_keys"),
            s0,
            lambda s, key: _advance(flow_col, length, s, key["page_id"], key["k"]),
        ),
    )
    group = floor_div(F.col("chunk"), F.lit(CHUNKS_PER_GROUP)).alias("_group")
    groups = (
        per_chunk.select("session_id", group, "chunk", chunk_map.alias("_map"))
        .groupBy("session_id", "_group")
        .agg(F.array_sort(F.collect_list(F.struct("chunk", "_map"))).alias("_maps"))
        .select(
            "session_id",
            "_group",
            _compose(F.transform("_maps", lambda m: m["_map"]), length).alias("_map"),
        )
    )
    return (
        groups.groupBy("session_id")
        .agg(F.array_sort(F.collect_list(F.struct("_group", "_map"))).alias("_maps"))
        .select(
            "session_id",
            F.element_at(
                _compose(F.transform("_maps", lambda m: m["_map"]), length), 1
            ).alias("depth"),
        )
    )


def session_funnel_depth(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Sessions reaching each step of a flow in order, and the share kept at each step.

    (step, page_id, sessions, step_rate, overall_rate): ``sessions`` counts
    sessions that visit the flow's first ``step`` pages in this order;
    ``step_rate`` divides by the previous step's sessions (null for step 1),
    ``overall_rate`` by step 1's; 0.0 when the divisor is 0.
    """
    spark = actions.sparkSession
    pages = [int(p) for p in flow]
    reached = (
        session_flow_depth(actions, pages)
        .where(F.col("depth") > 0)
        .select(F.explode(F.sequence(F.lit(1), F.col("depth"))).alias("step"))
        .groupBy("step")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    steps = spark.createDataFrame(
        [(i + 1, p) for i, p in enumerate(pages)], "step int, page_id bigint"
    )
    counted = steps.join(reached, "step", "left").select(
        "step", "page_id", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions")
    )
    # One row per flow step: the windows below see only those few rows.
    order = Window.orderBy("step")
    previous = F.lag("sessions").over(order)
    first = F.first("sessions").over(order)
    return counted.select(
        "step",
        "page_id",
        "sessions",
        F.when(
            previous.isNotNull(),
            F.coalesce(F.try_divide(F.col("sessions").cast("double"), previous), F.lit(0.0)),
        ).alias("step_rate"),
        F.coalesce(F.try_divide(F.col("sessions").cast("double"), first), F.lit(0.0)).alias(
            "overall_rate"
        ),
    )
