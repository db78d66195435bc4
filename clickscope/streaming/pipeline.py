"""The ad-click stream job: counts, live blacklist, clean counts, leaders, trend.

One ``foreachBatch`` runs the whole feedback loop for each micro-batch:

1. add the batch's valid clicks to the per (day, user, ad) counts, whatever
   the blacklist;
2. list every user whose count on one ad in one day passes the limit,
   recording the two-second arrival interval after which it happened;
3. drop clicks of users listed before the click's interval: the stored
   blacklist, listings of earlier micro-batches, and listings earlier in this
   micro-batch;
4. add the clean clicks to the per (date, province, city, ad) counts and the
   per-minute trend, and re-rank the touched (date, province) groups.

Counting inside a micro-batch is done per two-second arrival interval with
the operators of ``clickscope.operators.ads``, so the result does not depend
on how many intervals one trigger happens to read. A message waits until every log
partition has reached its arrival interval, so partitions that are read
unevenly give the same tables as a log read in order. Every table is a change
log tagged with the micro-batch id, and each micro-batch reads the state of
the batches before it; a replay after a failure therefore replaces what it
wrote before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickscope.functions.times import ad_batch_end, ad_batch_id
from clickscope.operators import ads
from clickscope.sinks.parts import State
from clickscope.sinks.tables import ChangeLog
from clickscope.sources.tables import AD_LOG_SCHEMA

AD_USER_CLICK_COUNT = "ad_user_click_count"
AD_BLACKLIST = "ad_blacklist"
AD_STAT = "ad_stat"
AD_PROVINCE_TOP3 = "ad_province_top3"
AD_CLICK_TREND = "ad_click_trend"
AD_CLEAN_CLICKS = "ad_clean_clicks"
AD_REJECTS = "ad_click_rejects"
AD_HELD = "ad_click_held"

# Batch id under which the stored blacklist seeds the live one.
_SEED_BATCH = -1


@dataclass(frozen=True)
class AdTables:
    """The pipeline's output tables under one folder."""

    spark: SparkSession
    root: str

    def _log(self, name: str, keys: list[str], *options, **more) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.root.rstrip('/')}/{name}", keys, *options, **more)

    @property
    def user_counts(self) -> ChangeLog:
        return self._log(AD_USER_CLICK_COUNT, ["date", "user_id", "ad_id"], partition_by="date")

    @property
    def blacklist(self) -> ChangeLog:
        return self._log(AD_BLACKLIST, ["user_id"])

    @property
    def geo_counts(self) -> ChangeLog:
        return self._log(AD_STAT, ["date", "province", "city", "ad_id"], partition_by="date")

    @property
    def province_top3(self) -> ChangeLog:
        return self._log(
            AD_PROVINCE_TOP3, ["date", "province", "ad_id"], ["date", "province"], "date"
        )

    @property
    def trend(self) -> ChangeLog:
        # The trend's date is a yyyyMMddHH hour; its log is kept per day.
        return self._log(
            AD_CLICK_TREND, ["date", "ad_id", "minute"], partition_by="date", partition_chars=8
        )

    @property
    def clean_clicks(self) -> ChangeLog:
        return self._log(AD_CLEAN_CLICKS, ["log_partition", "log_offset"], appended=True)

    @property
    def rejects(self) -> ChangeLog:
        return self._log(AD_REJECTS, ["log_partition", "log_offset"], appended=True)

    @property
    def held(self) -> ChangeLog:
        """Messages that wait for other log partitions, and how far each partition is."""
        return self._log(AD_HELD, ["log_partition", "log_offset"], appended=True)

    def counted(self) -> dict[str, ChangeLog]:
        """The tables that readers use, by name."""
        return {
            AD_USER_CLICK_COUNT: self.user_counts,
            AD_BLACKLIST: self.blacklist,
            AD_STAT: self.geo_counts,
            AD_PROVINCE_TOP3: self.province_top3,
            AD_CLICK_TREND: self.trend,
        }

    def compact(self) -> None:
        """Fold the change logs of every table into one current version.

        Only while no stream writes to them. A stream that goes on afterwards
        starts from the compacted tables.
        """
        logs = [*self.counted().values(), self.clean_clicks, self.rejects]
        last = self.held.last_batch()
        if last is None:
            return
        if any(log.last_batch() != last for log in logs):
            raise RuntimeError("the last micro-batch is not complete; restart the stream to finish it")
        # From here on the last batch counts as done, also if the stream's checkpoint lacks it.
        state = self.held.files.state(version=last)
        state.note["complete"] = last
        self.held.files.commit(state, last)
        for log in logs:
            log.compact()

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/_checkpoint"

    def listed_users(self) -> DataFrame | None:
        """Users the live blacklist holds, with the end of their listing interval."""
        current = self.blacklist.current()
        return None if current is None else current.select("user_id", "listed_at")


def _add_counts(prior: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """New cumulative counts of the keys touched by ``batch``."""
    if prior is None:
        return batch
    old = prior.select(*keys, F.col("click_count").alias("_old"))
    return batch.join(old, keys, "left").select(
        *keys, (F.col("click_count") + F.coalesce("_old", F.lit(0))).alias("click_count")
    )


def _touching(prior: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame | None:
    return None if prior is None else prior.join(batch.select(*keys).distinct(), keys, "left_semi")


def seed_blacklist(tables: AdTables, stored_blacklist: DataFrame) -> None:
    """Start the live blacklist from a stored one, once."""
    if tables.blacklist.current() is None:
        seed = ads.listed_users(stored_blacklist).select(
            "user_id", F.lit(None).cast("timestamp").alias("listed_at"), F.lit(True).alias("stored")
        )
        tables.blacklist.append(seed, _SEED_BATCH)


def _in_order(
    tables: AdTables, fields: DataFrame, batch_id: int, log_ends: dict[int, int | None]
) -> DataFrame:
    """The valid messages whose arrival interval every log partition has reached.

    The others are held and join a later micro-batch. How far a partition is
    (interval and offset) is one entry per partition, kept beside the held messages.
    """
    before = tables.held.note(before_batch=batch_id)
    reached = {int(p): at for p, at in before.get("reached", {}).items()}
    interval = ad_batch_id(F.col("arrival_time").cast("timestamp"))
    for r in fields.groupBy("log_partition").agg(F.max(interval), F.max("log_offset")).collect():
        known = reached.get(r[0], (r[1], r[2]))
        reached[r[0]] = (max(known[0], r[1]), max(known[1], r[2]))
    waited_for = [
        reached[p][0] if p in reached else None
        for p in reached.keys() | log_ends.keys()
        if log_ends.get(p) is None or p not in reached or reached[p][1] < log_ends[p]
    ]
    note = {"reached": reached, "waiting": False}
    valid = fields.where("valid")
    earlier = tables.held.current(before_batch=batch_id) if before.get("waiting") else None
    if earlier is not None:
        valid = valid.unionByName(ads.with_click_fields(earlier))
    latest = max((at for at, _ in reached.values()), default=0)
    if None in waited_for:
        ready = F.lit(False)
    elif min(waited_for, default=latest) >= latest:
        tables.held.files.commit(State(AD_LOG_SCHEMA.json(), {}, note), batch_id)
        return valid
    else:
        ready = interval <= min(waited_for)
    note["waiting"] = True
    tables.held.append(valid.where(~ready).select(*AD_LOG_SCHEMA.names), batch_id, note, replace=True)
    return valid.where(ready)


def process_click_batch(
    tables: AdTables,
    log_batch: DataFrame,
    batch_id: int,
    limit: int = ads.DEFAULT_CLICK_LIMIT,
    log_ends: dict[int, int | None] | None = None,
) -> None:
    """Run the feedback loop for one micro-batch of raw log messages.

    ``log_ends`` names the log's partitions, as far as they are known, and the last
    offset of those that are complete, which nothing has to wait for.
    """
    if tables.held.note().get("complete", batch_id - 1) >= batch_id:
        return
    fields = ads.with_click_fields(log_batch).persist(StorageLevel.MEMORY_AND_DISK)
    messages = None
    try:
        messages = _in_order(tables, fields, batch_id, log_ends or {}).persist(StorageLevel.MEMORY_AND_DISK)
        tables.rejects.append(
            fields.where(~F.col("valid")).select(
                "log_partition",
                "log_offset",
                F.col("arrival_time").cast("timestamp").alias("arrival_time"),
                "value",
            ),
            batch_id,
        )
        clicks = ads.with_batch(
            messages.select(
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
        keys = ["date", "user_id", "ad_id"]
        batch_counts = ads.user_ad_counts(clicks)
        # The days that this micro-batch touches are the only parts of the count
        # logs it reads. Clean clicks are a subset, so the same days bound their reads.
        days = tables.user_counts.parts_of(batch_counts)
        dates = None if days is None else [d.replace("-", "") for d in days]
        prior_counts = _touching(
            tables.user_counts.current(before_batch=batch_id, parts=days), batch_counts, keys
        )
        tables.user_counts.append(_add_counts(prior_counts, batch_counts, keys), batch_id)

        listed_before = tables.blacklist.current(before_batch=batch_id)
        crossings = ads.listing_batches(clicks, limit, prior_counts)
        stream_listed = (
            None
            if listed_before is None
            else listed_before.where(F.col("listed_at").isNotNull()).select("user_id")
        )
        new_listings = crossings if stream_listed is None else crossings.join(
            stream_listed, "user_id", "left_anti"
        )
        # A stored user may be listed again and stays blocked from the start.
        listings = new_listings.select("user_id", ad_batch_end("batch_id").alias("listed_at"))
        if listed_before is None:
            listings = listings.withColumn("stored", F.lit(False))
        else:
            stored = listed_before.where("stored").select("user_id", "stored")
            listings = listings.join(stored, "user_id", "left").fillna({"stored": False})
        tables.blacklist.append(listings, batch_id)

        # The interval that listed a user may go on in a later micro-batch: its
        # clicks stay, those of later intervals go.
        blocked = listings
        if listed_before is not None:
            earlier = listed_before.select("user_id", "listed_at", "stored")
            blocked = earlier.unionByName(listings.join(earlier.select("user_id"), "user_id", "left_anti"))
        flagged = clicks.join(blocked, "user_id", "left")
        clean = flagged.where(
            F.col("stored").isNull() | (~F.col("stored") & (ad_batch_end("batch_id") <= F.col("listed_at")))
        ).select(*ads.CLICK_COLUMNS)
        clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tables.clean_clicks.append(clean, batch_id)

            geo_keys = ["date", "province", "city", "ad_id"]
            geo_batch = ads.geo_ad_counts(clean)
            geo_prior = _touching(
                tables.geo_counts.current(before_batch=batch_id, parts=dates), geo_batch, geo_keys
            )
            tables.geo_counts.append(_add_counts(geo_prior, geo_batch, geo_keys), batch_id)

            touched_groups = geo_batch.select("date", "province").distinct()
            totals = tables.geo_counts.current(before_batch=batch_id + 1, parts=dates).join(
                touched_groups, ["date", "province"], "left_semi"
            )
            tables.province_top3.append(ads.province_top_ads(ads.sum_to_province(totals)), batch_id)

            trend_keys = ["date", "ad_id", "minute"]
            trend_batch = ads.ad_minute_trend(clean)
            trend_prior = _touching(
                tables.trend.current(before_batch=batch_id, parts=dates), trend_batch, trend_keys
            )
            tables.trend.append(_add_counts(trend_prior, trend_batch, trend_keys), batch_id)
        finally:
            clean.unpersist()
    finally:
        fields.unpersist()
        if messages is not None:
            messages.unpersist()


def start_ad_pipeline(
    log_stream: DataFrame,
    tables: AdTables,
    stored_blacklist: DataFrame,
    limit: int = ads.DEFAULT_CLICK_LIMIT,
    trigger: dict | None = None,
    log_ends: dict[int, int | None] | None = None,
) -> StreamingQuery:
    """Start the stream job; ``trigger`` defaults to two-second micro-batches.

    A partition that the stream has not read from yet is only waited for if
    ``log_ends`` names it, with its last offset if the log is complete, else with None.
    """
    seed_blacklist(tables, stored_blacklist)

    def run(batch: DataFrame, batch_id: int) -> None:
        process_click_batch(tables, batch, batch_id, limit, log_ends)

    writer = (
        log_stream.writeStream.foreachBatch(run)
        .option("checkpointLocation", tables.checkpoint)
        .trigger(**(trigger or {"processingTime": "2 seconds"}))
    )
    return writer.start()
