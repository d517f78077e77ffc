"""Captured SNMP messages: decoding, varbinds, display values, traps, request matching.

Decoding is the one place where Python runs per row: ``mapInArrow`` hands the
decoder whole Arrow batches of payloads on the executors, with no shuffle.
Only the four key columns and the payload are passed in.  Everything after the
decode is JVM-side DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portmeter.functions.net import INTEGER_TYPES, SNMP_TRAP_OID, USM_STATS_OID, oid_arcs
from portmeter.functions.numbers import shortest_decimal
from portmeter.functions.timefn import utc_date
from portmeter.sources.schemas import COUNTER, VARBIND

TRAP_V1 = T.StructType(
    [
        T.StructField("enterprise", T.StringType()),
        T.StructField("agent_address", T.StringType()),
        T.StructField("generic_trap", T.IntegerType()),
        T.StructField("specific_trap", T.IntegerType()),
        T.StructField("uptime", T.LongType()),
    ]
)

V3_HEADER = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("max_size", T.LongType()),
        T.StructField("flags", T.IntegerType()),
        T.StructField("security_model", T.IntegerType()),
        T.StructField("engine_id", T.BinaryType()),
        T.StructField("boots", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("context_engine_id", T.BinaryType()),
        T.StructField("context_name", T.StringType()),
    ]
)

MESSAGES = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("routerip", T.LongType()),
        T.StructField("cycle_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("community", T.StringType()),
        T.StructField("pdu_type", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("error_status", T.StringType()),
        T.StructField("error_index", T.IntegerType()),
        T.StructField("non_repeaters", T.IntegerType()),
        T.StructField("max_repetitions", T.IntegerType()),
        T.StructField("varbinds", T.ArrayType(VARBIND)),
        T.StructField("trap_v1", TRAP_V1),
        T.StructField("v3", V3_HEADER),
    ]
)

MESSAGE_COLUMNS = [f.name for f in MESSAGES.fields if f.name not in ("trap_v1", "v3")]
KEYS = ["capture_id", "ts", "routerip", "cycle_id"]
TRAP_PDUS = ("Trap", "SNMPv2Trap", "InformRequest")


def _decode_batches(batches):
    import pyarrow as pa

    from pyspark.sql.pandas.types import to_arrow_schema

    from portmeter.functions.ber import decode_message

    schema = to_arrow_schema(MESSAGES)
    fields = [f.name for f in MESSAGES.fields]
    for batch in batches:
        cols = batch.to_pydict()
        rows = []
        for i, payload in enumerate(cols["payload"]):
            m = decode_message(payload)
            for k in KEYS:
                m[k] = cols[k][i]
            rows.append({f: m.get(f) for f in fields})
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def decode_captures(captures: DataFrame) -> DataFrame:
    """One message row per capture_id: header fields, varbinds and a decode status.

    Repeated rows of a capture (same id) are collapsed before decoding, with a
    partial aggregate, so copies are never decoded twice.
    """
    unique = captures.select(*KEYS, "payload").dropDuplicates(["capture_id"])
    return unique.mapInArrow(_decode_batches, MESSAGES)


def explode_varbinds(messages: DataFrame) -> DataFrame:
    """One row per varbind of the decoded messages, with 0-based position and numeric arcs."""
    return (
        messages.filter(F.col("status") == "ok")
        .select("capture_id", "routerip", "cycle_id", "ts", F.posexplode("varbinds").alias("pos", "v"))
        .select(
            "capture_id", "routerip", "cycle_id", "ts", F.col("pos").cast("int").alias("pos"),
            F.col("v.oid").alias("oid"), oid_arcs(F.col("v.oid")).alias("arcs"), F.col("v.type").alias("type"),
            F.col("v.num").alias("num"), F.col("v.real").alias("real"), F.col("v.text").alias("text"),
            F.col("v.bytes").alias("bytes"),
        )
    )


def utf8_or_null(b) -> F.Column:
    """Bytes as text when they are valid UTF-8, else null."""
    return F.try_validate_utf8(F.col(b).cast("string")) if isinstance(b, str) else F.try_validate_utf8(b.cast("string"))


def render_values(varbinds: DataFrame) -> DataFrame:
    """Display text of each value: strings as text or hex, OIDs and addresses as is, numbers in decimal."""
    t = F.col("type")
    as_text = utf8_or_null("bytes")
    is_hex = (t == "OctetString") & as_text.isNull() & F.col("bytes").isNotNull()
    display = (
        F.when(t == "OctetString", F.coalesce(as_text, F.lower(F.hex("bytes"))))
        .when(t.isin("ObjectIdentifier", "IPAddress"), F.coalesce(F.col("text"), F.lit("")))
        .when(t.isin(*INTEGER_TYPES), F.col("num").cast("string"))
        .when(t.isin("OpaqueFloat", "OpaqueDouble"), shortest_decimal(F.col("real")))
        .otherwise(F.lit(""))
    )
    return varbinds.select("capture_id", "pos", "oid", "type", display.alias("display"), is_hex.alias("is_hex"))


def trap_events(messages: DataFrame) -> DataFrame:
    """One flat row per decoded trap or inform: enterprise, agent, codes, uptime, trap OID."""
    m = messages.filter((F.col("status") == "ok") & F.col("pdu_type").isin(*TRAP_PDUS))
    v1 = F.col("version") == "1"
    first = F.try_element_at("varbinds", F.lit(1))
    trap_oid = F.try_element_at(F.filter("varbinds", lambda x: x["oid"] == SNMP_TRAP_OID), F.lit(1))["text"]
    uptime_v2 = F.when(first["type"] == "TimeTicks", first["num"].cast("bigint"))
    return m.select(
        "capture_id",
        "ts",
        "routerip",
        "version",
        "pdu_type",
        F.when(v1, F.col("trap_v1.enterprise")).alias("enterprise"),
        F.when(v1, F.col("trap_v1.agent_address")).alias("agent_address"),
        F.when(v1, F.col("trap_v1.generic_trap")).alias("generic_trap"),
        F.when(v1, F.col("trap_v1.specific_trap")).alias("specific_trap"),
        F.when(v1, F.col("trap_v1.uptime")).otherwise(uptime_v2).alias("uptime"),
        F.when(~v1, trap_oid).alias("trap_oid"),
        F.coalesce(F.size("varbinds"), F.lit(0)).cast("int").alias("n_varbinds"),
    )


def decode_status_summary(messages: DataFrame) -> DataFrame:
    """Captures per router, UTC day, status, version and PDU type."""
    return messages.groupBy(
        "routerip", utc_date("ts").alias("day"), "status", "version", "pdu_type"
    ).agg(F.count(F.lit(1)).alias("n"))


def duplicate_replies(captures: DataFrame) -> DataFrame:
    """Captures repeating an earlier capture's exact payload from the same router under a new id.

    The first capture of each (router, payload) is found with a partial
    aggregate keyed by a payload hash plus the payload itself, then joined
    back; a payload repeated very often never lands in one window.
    """
    c = (
        captures.select("capture_id", "routerip", "ts", "payload")
        .distinct()
        .filter(F.length("payload") > 0)
        .withColumn("_h", F.xxhash64("payload"))
    )
    first = c.groupBy("routerip", "_h", "payload").agg(
        F.min_by(F.struct("ts", "capture_id"), F.struct("ts", "capture_id")).alias("_first"),
        F.count(F.lit(1)).alias("_n"),
    ).filter(F.col("_n") >= 2)
    j = c.join(first, ["routerip", "_h", "payload"], "inner").filter(F.col("capture_id") != F.col("_first.capture_id"))
    return j.select(
        "capture_id",
        "routerip",
        F.col("_first.capture_id").alias("first_capture_id"),
        ((F.unix_micros("ts") - F.unix_micros("_first.ts")) / 1000.0).alias("delay_ms"),
    )


def requests_of(attempts: DataFrame) -> DataFrame:
    """One row per logged request: first send, deadline and number of attempts."""
    return attempts.distinct().groupBy("routerip", "cycle_id", "batch_no").agg(
        F.min("sent_ts").alias("first_sent"),
        F.max("deadline_ts").alias("deadline"),
        F.count(F.lit(1)).alias("n_attempts"),
    )


BUCKET_SECONDS = 60  # time buckets of the interval join between requests and replies


def _bucketed(df: DataFrame, start: str, end: str) -> DataFrame:
    s = F.floor(F.unix_seconds(start) / BUCKET_SECONDS)
    e = F.floor(F.unix_seconds(end) / BUCKET_SECONDS)
    return df.withColumn("_bucket", F.explode(F.sequence(s, e)))


def match_responses(attempts: DataFrame, messages: DataFrame) -> DataFrame:
    """One outcome per logged request: its first usable reply, or ``timeout``.

    A reply is usable when it decoded, came from the request's router within
    the request's window, and carries the id of an attempt sent at or before
    it, or id 0; a one-varbind SNMPv3 Report of a usmStats counter matches
    whatever its id.  Id matches are an equi-join on (router, id); id-0 and
    Report replies are matched by an interval join binned on one-minute
    buckets, so each reply meets only the requests of its own minutes.
    """
    reqs = requests_of(attempts)
    replies = messages.filter(F.col("status") == "ok").select("capture_id", "routerip", "ts", "request_id", "version", "pdu_type", "varbinds")
    is_report = (
        (F.col("version") == "3")
        & (F.col("pdu_type") == "Report")
        & (F.size("varbinds") == 1)
        & F.col("varbinds")[0]["oid"].rlike(r"^\.1\.3\.6\.1\.6\.3\.15\.1\.1\.[1-6](\.|$)")
    )
    replies = replies.withColumn("_report", is_report)
    att = attempts.distinct().join(reqs, ["routerip", "cycle_id", "batch_no"], "inner")
    by_id = (
        replies.filter(~F.col("_report") & (F.col("request_id") != 0))
        .join(att, ["routerip", "request_id"], "inner")
        .filter(
            (F.col("sent_ts") <= F.col("ts")) & (F.col("first_sent") <= F.col("ts")) & (F.col("ts") <= F.col("deadline"))
        )
        .groupBy("routerip", "cycle_id", "batch_no", "capture_id", "ts", "first_sent")
        .agg(F.max_by(F.struct("attempt", "sent_ts"), F.struct("sent_ts", "attempt")).alias("_att"))
        .select("routerip", "cycle_id", "batch_no", "capture_id", "ts", "first_sent",
                F.col("_att.attempt").alias("attempt"), F.col("_att.sent_ts").alias("att_sent"))
    )
    loose = replies.filter(F.col("_report") | (F.col("request_id") == 0))
    loose = loose.withColumn("_bucket", F.floor(F.unix_seconds("ts") / BUCKET_SECONDS))
    windows = _bucketed(reqs, "first_sent", "deadline")
    by_window = (
        loose.join(windows, ["routerip", "_bucket"], "inner")
        .filter((F.col("first_sent") <= F.col("ts")) & (F.col("ts") <= F.col("deadline")))
        .select("routerip", "cycle_id", "batch_no", "capture_id", "ts", "first_sent",
                F.lit(None).cast("int").alias("attempt"), F.lit(None).cast("timestamp").alias("att_sent"))
    )
    cands = by_id.unionByName(by_window)
    best = cands.groupBy("routerip", "cycle_id", "batch_no").agg(
        F.min_by(F.struct("capture_id", "ts", "first_sent", "attempt", "att_sent"), F.struct("ts", "capture_id")).alias("b")
    )
    lat_from = F.coalesce(F.col("b.att_sent"), F.col("b.first_sent"))
    out = reqs.join(best, ["routerip", "cycle_id", "batch_no"], "left")
    return out.select(
        "routerip",
        "cycle_id",
        "batch_no",
        F.when(F.col("b").isNotNull(), F.lit("ok")).otherwise(F.lit("timeout")).alias("outcome"),
        F.col("b.capture_id").alias("capture_id"),
        F.col("b.attempt").alias("attempt"),
        ((F.unix_micros("b.ts") - F.unix_micros(lat_from)) / 1000.0).alias("latency_ms"),
        "first_sent",
        "n_attempts",
    )


def retry_rate(matches: DataFrame) -> DataFrame:
    """Per router and UTC day of first send: requests, retried requests and timeouts."""
    return (
        matches.groupBy("routerip", utc_date("first_sent").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count(F.when(F.col("n_attempts") > 1, 1)).alias("n_retried"),
            F.count(F.when(F.col("outcome") == "timeout", 1)).alias("n_timeout"),
        )
        .withColumn("timeout_ratio", F.col("n_timeout") / F.col("n_requests"))
    )


def response_latency_approx(matches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th-percentile latency per router (mergeable quantile sketches)."""
    ok = matches.filter(F.col("outcome") == "ok")
    return ok.groupBy("routerip").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.percentile_approx("latency_ms", F.array(F.lit(0.5), F.lit(0.99)), accuracy).alias("_q"),
    ).select("routerip", "n_replies", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p99_ms"))


def captures_to_poll_values(matches: DataFrame, messages: DataFrame) -> DataFrame:
    """Counter rows shaped like the collector feed, from each request's matched reply."""
    ok = matches.filter(F.col("outcome") == "ok").select("routerip", "cycle_id", "batch_no", "capture_id")
    m = messages.filter(F.col("status") == "ok").select("capture_id", "ts", F.posexplode("varbinds").alias("pos", "v"))
    return ok.join(m, "capture_id", "inner").select(
        "routerip",
        "cycle_id",
        F.col("ts").alias("poll_ts"),
        "batch_no",
        F.col("pos").cast("int").alias("pos"),
        F.col("v.oid").alias("oid"),
        F.col("v.type").alias("type"),
        F.col("v.num").cast(COUNTER).alias("num"),
        F.when(F.col("v.type") == "OctetString", utf8_or_null(F.col("v.bytes"))).alias("text"),
        F.col("ts").alias("received_ts"),
    )


def reconcile_feed(varbinds: DataFrame, values: DataFrame) -> DataFrame:
    """Each counter of a router run as captured on the wire and as the collector fed it, and whether they agree.

    ``varbinds`` are those of GetResponse messages.  Either side gives its latest
    value of an OID; repeated rows change nothing.  The text of a fed string is
    compared with the captured bytes.
    """
    key = ["routerip", "cycle_id", "oid"]
    nothing = F.lit(None).cast("binary")

    def latest(rows: DataFrame, raw, at: list[str], side: str) -> DataFrame:
        value = F.struct("type", "num", F.when(F.col("type") == "OctetString", raw).otherwise(nothing).alias("bytes"))
        return rows.groupBy(*key).agg(F.max_by(value, F.struct(*at)).alias(side))

    captured = latest(varbinds, F.col("bytes"), ["ts", "capture_id", "pos"], "captured")
    fed = latest(values, F.col("text").cast("binary"), ["batch_no", "pos"], "fed")
    outcome = (
        F.when(F.col("fed").isNull(), "capture_only").when(F.col("captured").isNull(), "feed_only")
        .when(F.col("captured").eqNullSafe(F.col("fed")), "equal").otherwise("differs")
    )
    return captured.join(fed, key, "full").withColumn("outcome", outcome)


def reconciled_runs(compared: DataFrame) -> DataFrame:
    """:func:`reconcile_feed` counted per router run."""
    names = {"equal": "n_equal", "differs": "n_differ", "capture_only": "n_capture_only", "feed_only": "n_feed_only"}
    runs = compared.groupBy("routerip", "cycle_id").agg(*[F.count(F.when(F.col("outcome") == o, 1)).alias(n) for o, n in names.items()])
    both = F.col("n_equal") + F.col("n_differ")
    status = (
        F.when(both + F.col("n_capture_only") == 0, "no_capture").when(both + F.col("n_feed_only") == 0, "no_feed")
        .when(F.col("n_differ") + F.col("n_capture_only") + F.col("n_feed_only") == 0, "match").otherwise("mismatch")
    )
    return runs.withColumn("status", status)
