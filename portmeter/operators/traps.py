"""Trap analytics: hourly rates, storms in sliding windows, link flaps and current link state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portmeter.functions.net import IF_INDEX_OID, LINK_DOWN_OID, LINK_UP_OID
from portmeter.functions.timefn import utc_hour

FLAP_GAP_SECONDS = 15 * 60  # quiet time that ends a flap session
MIN_FLAPS = 3  # traps a session needs to count as flapping


def link_kind(trap_oid="trap_oid", generic="generic_trap") -> F.Column:
    """'down', 'up' or null for a trap row (v2 trap OID or v1 generic code)."""
    t, g = F.col(trap_oid), F.col(generic)
    return (
        F.when((t == LINK_DOWN_OID) | (g == 2), F.lit("down"))
        .when((t == LINK_UP_OID) | (g == 3), F.lit("up"))
    )


def trap_rate_hourly(traps: DataFrame) -> DataFrame:
    """Traps per router and UTC hour, with linkDown and linkUp counts."""
    k = link_kind()
    return traps.groupBy("routerip", utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_traps"),
        F.count(F.when(k == "down", 1)).alias("n_down"),
        F.count(F.when(k == "up", 1)).alias("n_up"),
    )


def trap_storms(traps: DataFrame, length: str = "10 minutes", step: str = "1 minute", threshold: int = 20) -> DataFrame:
    """Sliding windows (aligned on whole UTC minutes) in which a router sent ``threshold`` or more traps."""
    return (
        traps.groupBy("routerip", F.window("ts", length, step).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= threshold)
        .select("routerip", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")
    )


def link_events(traps: DataFrame, varbinds: DataFrame) -> DataFrame:
    """Link up/down traps with the interface index of their first ifIndex varbind."""
    idx = (
        varbinds.filter(F.col("oid").startswith(IF_INDEX_OID))
        .groupBy("capture_id")
        .agg(F.min_by("num", "pos").alias("ifindex"))
    )
    t = traps.withColumn("kind", link_kind()).filter(F.col("kind").isNotNull())
    return t.join(idx, "capture_id", "inner").filter(F.col("ifindex").isNotNull()).select(
        "capture_id", "ts", "routerip", F.col("ifindex").cast("bigint").alias("ifindex"), "kind"
    )


def link_flaps(events: DataFrame, gap_seconds: int = FLAP_GAP_SECONDS, min_events: int = MIN_FLAPS) -> DataFrame:
    """Sessions of link traps on one interface split by quiet gaps longer than ``gap_seconds``."""
    w = Window.partitionBy("routerip", "ifindex").orderBy("ts", "capture_id")
    gap = (F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w))) > gap_seconds * 1_000_000
    e = events.withColumn("_new", F.coalesce(gap, F.lit(True)).cast("int"))
    e = e.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (
        e.groupBy("routerip", "ifindex", "_session")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("n_events"),
            F.count(F.when(F.col("kind") == "down", 1)).alias("n_down"),
        )
        .filter(F.col("n_events") >= min_events)
        .drop("_session")
    )


def link_state(events: DataFrame) -> DataFrame:
    """Current state of each interface from its link traps, and how often it changed."""
    e = events.dropDuplicates(["capture_id"])
    w = Window.partitionBy("routerip", "ifindex").orderBy("ts", "capture_id")
    changed = F.coalesce(F.lag("kind").over(w) != F.col("kind"), F.lit(True))
    e = e.withColumn("_changed", changed)
    return e.groupBy("routerip", "ifindex").agg(
        F.max_by(F.struct("kind", "ts"), F.struct("ts", "capture_id")).alias("_last"),
        F.count(F.when(F.col("_changed"), 1)).alias("n_changes"),
    ).select("routerip", "ifindex", F.col("_last.kind").alias("state"), F.col("_last.ts").alias("since_ts"), "n_changes")
