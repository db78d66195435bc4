"""Ad-click log: parsing, counts, rankings and the click-fraud blacklist.

The log holds one message per click, ``epoch_ms province city user_id
ad_id`` separated by white space. Messages are processed in two-second
arrival batches; a user whose count on one ad in one day passes the limit
after batch N is blacklisted, and that user's clicks from batch N + 1 on are
not counted. Because the batch of every message is known from its arrival
time, the whole feedback loop is reproduced here as grouped and windowed
plans, which equals running the stream batch by batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.times import ad_batch_end, ad_batch_id, epoch_ms_to_ts
from clickscope.operators.joins import broadcast_if_small
from clickscope.session import work_root

# Daily clicks on one ad above which a user is treated as a click-fraud account.
DEFAULT_CLICK_LIMIT = 100
_DAY_MINUTES = 1440
_INTEGER = r"^[+-]?[0-9]+$"

CLICK_COLUMNS = (
    "log_partition",
    "log_offset",
    "arrival_time",
    "ts",
    "province",
    "city",
    "user_id",
    "ad_id",
)


def _tokens(value: Column) -> Column:
    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    return F.split(trimmed, r"\s+")


def _integer(token: Column) -> Column:
    return F.when(token.rlike(_INTEGER), token.try_cast("long"))


def _with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once for each row.

    An ordinary column is copied into every filter and expression that uses
    it, and parsing a message costs far more than anything done with its fields.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_click_fields(log: DataFrame) -> DataFrame:
    """Add the parsed fields and a ``valid`` flag to raw log messages.

    Valid: at least five white-space separated fields, with integer first
    (epoch ms), fourth (user) and fifth (ad); later fields are ignored.
    """
    tok = F.col("_tokens")
    fields = F.struct(
        F.size(tok).alias("_n"),
        _integer(F.get(tok, 0)).alias("_ms"),
        F.get(tok, 1).alias("province"),
        F.get(tok, 2).alias("city"),
        _integer(F.get(tok, 3)).alias("user_id"),
        _integer(F.get(tok, 4)).alias("ad_id"),
    )
    split = _with_column_once(log, "_tokens", _tokens(F.col("value")))
    parsed = _with_column_once(split, "_fields", fields).select(*(log[c] for c in log.columns), "_fields.*")
    valid = (
        (F.col("_n") >= 5)
        & F.col("_ms").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("ad_id").isNotNull()
        & F.coalesce(F.col("value"), F.lit("")).rlike(r"\S")
    )
    return parsed.withColumn("ts", epoch_ms_to_ts(F.col("_ms"))).withColumn(
        "valid", F.coalesce(valid, F.lit(False))
    )


def parse_ad_clicks(log: DataFrame) -> DataFrame:
    """Typed clicks of the valid messages, one row per message."""
    return (
        with_click_fields(log)
        .where(F.col("valid"))
        .select(
            "log_partition",
            "log_offset",
            F.col("arrival_time").cast("timestamp").alias("arrival_time"),
            "ts",
            "province",
            "city",
            "user_id",
            "ad_id",
        )
    )


def rejected_ad_messages(log: DataFrame) -> DataFrame:
    """Messages that cannot be typed, with their partition, offset and text."""
    return (
        with_click_fields(log)
        .where(~F.col("valid"))
        .select(
            "log_partition",
            "log_offset",
            F.col("arrival_time").cast("timestamp").alias("arrival_time"),
            "value",
        )
    )


def day_key(ts: Column | str = "ts") -> Column:
    """yyyy-MM-dd of the event time."""
    return F.date_format(ts, "yyyy-MM-dd")


def date_key(ts: Column | str = "ts") -> Column:
    """yyyyMMdd of the event time."""
    return F.date_format(ts, "yyyyMMdd")


def hour_key(ts: Column | str = "ts") -> Column:
    """yyyyMMddHH of the event time."""
    return F.date_format(ts, "yyyyMMddHH")


def minute_key(ts: Column | str = "ts") -> Column:
    """Two-digit minute of the event time."""
    return F.date_format(ts, "mm")


def listed_users(blacklist: DataFrame) -> DataFrame:
    """Distinct non-null user ids of a stored blacklist."""
    return blacklist.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def exclude_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks of users not on the blacklist; a listed user loses every ad.

    A blacklist within the broadcast bound is shipped to every task.
    """
    return clicks.join(broadcast_if_small(listed_users(blacklist)), "user_id", "left_anti").select(
        *clicks.columns
    )


def user_ad_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (yyyy-MM-dd day, user, ad)."""
    return clicks.groupBy(day_key().alias("date"), "user_id", "ad_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def geo_ad_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (yyyyMMdd date, province, city, ad)."""
    return clicks.groupBy(date_key().alias("date"), "province", "city", "ad_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def province_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (yyyyMMdd date, province, ad)."""
    return clicks.groupBy(date_key().alias("date"), "province", "ad_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def sum_to_province(geo_counts: DataFrame) -> DataFrame:
    """Add city totals up to (date, province, ad)."""
    return geo_counts.groupBy("date", "province", "ad_id").agg(
        F.sum("click_count").cast("long").alias("click_count")
    )


def province_top_ads(province_counts: DataFrame, n: int = 3) -> DataFrame:
    """The n most clicked ads per (date, province), ties by ascending ad."""
    w = Window.partitionBy("date", "province").orderBy(F.desc("click_count"), F.asc("ad_id"))
    return (
        province_counts.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= F.lit(n))
        .select("date", "province", "ad_id", "click_count")
    )


def ad_minute_trend(clicks: DataFrame) -> DataFrame:
    """Clicks per (yyyyMMddHH, ad, mm) of event time."""
    return clicks.groupBy(hour_key().alias("date"), "ad_id", minute_key().alias("minute")).agg(
        F.count(F.lit(1)).alias("click_count")
    )


def ad_click_trend_last_hour(clicks: DataFrame) -> DataFrame:
    """Clicks per (minute, ad) in the 60 minutes up to the latest event minute."""
    per_minute = minute_ad_clicks(clicks)
    latest = per_minute.agg(F.max("minute")).scalar()
    return per_minute.where(
        F.col("minute") >= latest - F.expr("INTERVAL 59 MINUTES")
    ).select("minute", "ad_id", "click_count")


def minute_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (event minute, ad)."""
    return clicks.groupBy(F.date_trunc("minute", "ts").alias("minute"), "ad_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def sliding_ad_clicks(
    minute_counts: DataFrame, length: str = "60 minutes", changed: str | None = None
) -> DataFrame:
    """Clicks per ad in every event-time window [start, start + length).

    Windows start every minute and are summed up from counts per minute, so a
    click is counted once, not once per window it falls into. ``changed`` names a
    boolean column; only windows with such a minute are returned.

    A minute's clicks are in every window that starts in the ``length`` up to it, so they
    are added where these starts begin and taken away after the last. The running
    total only changes there, and each window is written out once, from the total it has.
    Starts are summed up by ad and day: no task sorts more than a few rows per minute of
    a day together, however many clicks an ad has.
    """
    minute = F.floor(F.unix_seconds("minute") / 60)
    minutes = F.floor(F.unix_seconds(F.timestamp_seconds(F.lit(0)) + F.expr(f"interval {length}")) / 60)
    is_changed = F.coalesce(F.col(changed), F.lit(False)) if changed else F.lit(True)
    starts = minute_counts.where("minute is not null").select(
        "ad_id", "click_count", is_changed.cast("long").alias("changed"), (minute - minutes + 1).alias("first"), (minute + 1).alias("after")
    )
    day = F.explode(F.sequence(F.floor(F.col("first") / _DAY_MINUTES), F.floor((F.col("after") - 1) / _DAY_MINUTES)))
    by_day = starts.select("*", day.alias("day"))

    def step(at: Column, sign: int) -> Column:
        return F.struct(at.alias("start"), *((F.col(c) * sign).alias(c) for c in ("click_count", "changed")))

    begin = F.greatest("first", F.col("day") * _DAY_MINUTES)
    end = F.least("after", (F.col("day") + 1) * _DAY_MINUTES)
    steps = by_day.select("ad_id", "day", F.inline(F.array(step(begin, 1), step(end, -1))))
    in_order = Window.partitionBy("ad_id", "day").orderBy("start")
    totals = steps.select(
        "ad_id",
        "start",
        F.lead("start").over(in_order).alias("next"),
        F.sum("click_count").over(in_order).alias("click_count"),
        F.sum("changed").over(in_order).alias("changed"),
    ).where("next > start and changed > 0")
    windows = totals.select("ad_id", "click_count", F.explode(F.sequence("start", F.col("next") - 1)).alias("start"))
    return windows.select(
        F.timestamp_seconds(F.col("start") * 60).alias("window_start"),
        F.timestamp_seconds((F.col("start") + minutes) * 60).alias("window_end"),
        "ad_id",
        "click_count",
    )


def with_batch(clicks: DataFrame) -> DataFrame:
    """Add ``batch_id``, the two-second arrival interval of each message."""
    return clicks.withColumn("batch_id", ad_batch_id("arrival_time"))


def listing_batches(
    clicks: DataFrame,
    limit: int = DEFAULT_CLICK_LIMIT,
    prior_counts: DataFrame | None = None,
) -> DataFrame:
    """(user_id, batch_id): the batch after which each user first passes the limit.

    A user is listed after the earliest batch in which the clicks of a day on
    one ad pass the limit. ``prior_counts`` (date, user_id, ad_id, click_count)
    are counts from earlier batches, for incremental use in a stream; users whom
    these alone would list are left out.

    Clicks are counted per (day, user, ad) first. Few of these keys pass the
    limit, and only theirs are counted again per batch and summed up in order.
    """
    key = ["date", "user_id", "ad_id"]
    keyed = clicks.select(day_key().alias("date"), "user_id", "ad_id", "batch_id")
    totals = keyed.groupBy(*key).agg(F.count("*").alias("n"))
    if prior_counts is not None:
        prior = prior_counts.select(*key, F.col("click_count").alias("n"))
        totals = totals.unionByName(prior).groupBy(*key).agg(F.sum("n").alias("n"))
    passed = totals.where(F.col("n") > limit).select(*key)
    steps = keyed.join(passed, key, "left_semi").groupBy(*key, "batch_id").agg(F.count("*").alias("n"))
    if prior_counts is not None:  # before every batch
        earlier = prior.join(passed, key, "left_semi").withColumn("batch_id", F.lit(None).cast("long"))
        steps = steps.unionByName(earlier)
    upto = F.sum("n").over(Window.partitionBy(*key).orderBy(F.asc_nulls_first("batch_id")))
    return (
        steps.withColumn("upto", upto)
        .where((F.col("upto") > limit) & (F.col("upto") - F.col("n") <= limit))
        .groupBy("user_id")
        .agg(F.min("batch_id").alias("batch_id"), F.count_if(F.col("batch_id").isNull()).alias("earlier"))
        .where("earlier = 0")
        .select("user_id", "batch_id")
    )


def live_blacklist(
    clicks: DataFrame, blacklist: DataFrame, limit: int = DEFAULT_CLICK_LIMIT
) -> DataFrame:
    """(user_id, listed_batch): stored users at batch -inf, then new offenders.

    ``clicks`` must carry ``batch_id``. A stored user has a null batch,
    meaning listed before every batch.
    """
    stored = listed_users(blacklist).withColumn("listed_batch", F.lit(None).cast("long"))
    new = listing_batches(clicks, limit).select(
        "user_id", F.col("batch_id").alias("listed_batch")
    )
    return stored.unionByName(new.join(stored.select("user_id"), "user_id", "left_anti"))


def stream_blacklist(clicks: DataFrame, limit: int = DEFAULT_CLICK_LIMIT) -> DataFrame:
    """Users listed by the stream, with the end of the listing batch."""
    return listing_batches(with_batch(clicks), limit).select(
        "user_id", ad_batch_end("batch_id").alias("listed_at")
    )


def with_removed_flag(
    clicks: DataFrame, blacklist: DataFrame, limit: int = DEFAULT_CLICK_LIMIT
) -> DataFrame:
    """Add ``batch_id`` and ``removed``: the user was listed before the click's batch.

    The listed users are far fewer than the clicks; they are broadcast
    when within the bound and shuffled otherwise.
    """
    batched = with_batch(clicks)
    listed = broadcast_if_small(
        live_blacklist(batched, blacklist, limit).withColumn("_listed", F.lit(True)),
        materialize=True,
    )
    removed = (
        F.when(F.col("_listed").isNull(), F.lit(False))
        .when(F.col("listed_batch").isNull(), F.lit(True))
        .otherwise(F.col("listed_batch") < F.col("batch_id"))
    )
    return (
        batched.join(listed, "user_id", "left")
        .withColumn("removed", removed)
        .drop("_listed", "listed_batch")
    )


def stream_clean_clicks(
    clicks: DataFrame, blacklist: DataFrame, limit: int = DEFAULT_CLICK_LIMIT
) -> DataFrame:
    """Clicks kept by the live blacklist, in the click columns."""
    return with_removed_flag(clicks, blacklist, limit).where(~F.col("removed")).select(
        *CLICK_COLUMNS
    )


def blacklist_impact(
    clicks: DataFrame, blacklist: DataFrame, limit: int = DEFAULT_CLICK_LIMIT
) -> DataFrame:
    """Per (yyyy-MM-dd day, ad): valid clicks and those the live blacklist removed."""
    flagged = with_removed_flag(clicks, blacklist, limit)
    return (
        flagged.groupBy(day_key().alias("date"), "ad_id")
        .agg(
            F.count(F.lit(1)).alias("total_clicks"),
            F.count_if("removed").alias("removed_clicks"),
        )
        .withColumn("removed_ratio", F.col("removed_clicks") / F.col("total_clicks"))
    )


def blacklist_offenders(clicks: DataFrame, limit: int = DEFAULT_CLICK_LIMIT) -> DataFrame:
    """Distinct users with more than ``limit`` clicks on one ad in one day."""
    return (
        user_ad_counts(clicks)
        .where(F.col("click_count") > F.lit(limit))
        .select("user_id")
        .distinct()
    )


def approx_distinct_ad_users(clicks: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct users (HLL sketch) and exact clicks per (UTC day, ad).

    The sketch stays exact for small groups and has about 1% relative error
    above them; partial sketches merge across tasks.
    """
    return clicks.groupBy(F.to_date("ts").alias("day"), "ad_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("users"),
        F.count(F.lit(1)).alias("clicks"),
    )


def click_fraud_report(clicks: DataFrame, factor: int = 3) -> DataFrame:
    """Days on which a user clicks far more, or far more one-sidedly, than usual.

    A user's usual is taken from their other days with clicks; for a user of one
    day, from all users' days. A day is reported if its clicks per minute exceed
    ``factor`` times the usual, or if the share of its most clicked ad does and
    that ad also has more clicks than the top ads of the usual days on average.
    Shares are compared as products of whole numbers, so equal is not more.

    Clicks are counted per (day, user, ad) before anything is shuffled; what a
    window gathers per user is one row a day.
    """
    daily = (
        clicks.groupBy(F.to_date("ts").alias("day"), "user_id", "ad_id")
        .agg(F.count("*").alias("n"))
        .groupBy("day", "user_id")
        .agg(F.sum("n").alias("clicks"), F.max(F.struct("n", (-F.col("ad_id")).alias("ad"))).alias("top"))
        .select("day", "user_id", "clicks", (-F.col("top.ad")).alias("top_ad_id"), F.col("top.n").alias("top_clicks"))
    )
    work_root(clicks.sparkSession)
    daily = daily.checkpoint()
    everyone = daily.agg(F.count("*"), F.sum("clicks"), F.sum("top_clicks")).first()
    user = Window.partitionBy("user_id")
    days = F.count("*").over(user)

    def usual(own: Column, of_all: int | None) -> Column:
        return F.when(days > 1, own).otherwise(F.lit(of_all).cast("long"))

    compared = daily.select(
        "*",
        usual(days - 1, everyone[0]).alias("u_days"),
        usual(F.sum("clicks").over(user) - F.col("clicks"), everyone[1]).alias("u_clicks"),
        usual(F.sum("top_clicks").over(user) - F.col("top_clicks"), everyone[2]).alias("u_top"),
    )
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    busy = whole("clicks") * whole("u_days") > whole("u_clicks") * factor
    one_sided = (whole("top_clicks") * whole("u_clicks") > whole("u_top") * whole("clicks") * factor) & (
        whole("top_clicks") * whole("u_days") > whole("u_top")
    )
    return compared.where(busy | one_sided).select(
        "day",
        "user_id",
        "clicks",
        (F.col("clicks") / _DAY_MINUTES).alias("clicks_per_minute"),
        (F.col("u_clicks") / F.col("u_days") / _DAY_MINUTES).alias("usual_clicks_per_minute"),
        "top_ad_id",
        (F.col("top_clicks") / F.col("clicks")).alias("top_share"),
        (F.col("u_top") / F.col("u_clicks")).alias("usual_top_share"),
    )
