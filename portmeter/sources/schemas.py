"""Declared schemas of the input tables.

Counters are unsigned 64-bit values and reach 2^64 - 1, which does not fit a
``bigint``; they are held as ``decimal(20,0)`` everywhere.  Accumulated octet
totals use ``decimal(38,0)``.  Times are UTC instants (``timestamp``).
"""

from pyspark.sql import types as T

COUNTER = T.DecimalType(20, 0)
DELTA = T.DecimalType(21, 0)
TOTAL = T.DecimalType(38, 0)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Routers to poll; a null community means "use the default".
ROUTERS = _schema(("ip", T.LongType()), ("snmp_ro", T.StringType()))

# Billed ports: the accounting key is ``name``.
PORTS = _schema(
    ("name", T.StringType()),
    ("routerip", T.LongType()),
    ("ref", T.StringType()),
    ("ifname", T.StringType()),
    ("ifip", T.LongType()),
    ("group_id", T.LongType()),
    ("contract_speed", T.LongType()),
)

# Interfaces discovered on the routers.
IFACES = _schema(
    ("routerip", T.LongType()),
    ("ifname", T.StringType()),
    ("ifip", T.LongType()),
    ("snmpid", T.IntegerType()),
)

# Shared (group) burst contracts.
CONTRACTS = _schema(
    ("id", T.LongType()),
    ("contract_speed", T.LongType()),
    ("contract_remain", T.LongType()),
    ("last_speed", T.DoubleType()),
    ("last_upd", T.TimestampType()),
)

# Running state of each port as of the last accounting run.
PORT_STATE = _schema(
    ("name", T.StringType()),
    ("input", COUNTER),
    ("output", COUNTER),
    ("input_p", COUNTER),
    ("output_p", COUNTER),
    ("input_day", TOTAL),
    ("output_day", TOTAL),
    ("input_period", TOTAL),
    ("output_period", TOTAL),
    ("contract_remain", T.LongType()),
    ("changed", T.TimestampType()),
    ("changed_mod", T.TimestampType()),
    ("changed_mod_p", T.TimestampType()),
)

# Counter replies landed by the collector, one row per value.
POLL_VALUES = _schema(
    ("routerip", T.LongType()),
    ("cycle_id", T.LongType()),
    ("poll_ts", T.TimestampType()),
    ("batch_no", T.IntegerType()),
    ("pos", T.IntegerType()),
    ("oid", T.StringType()),
    ("type", T.StringType()),
    ("num", COUNTER),
    ("text", T.StringType()),
    ("received_ts", T.TimestampType()),
)

# One row per request the collector sent.
POLL_OUTCOMES = _schema(
    ("routerip", T.LongType()),
    ("cycle_id", T.LongType()),
    ("batch_no", T.IntegerType()),
    ("outcome", T.StringType()),
    ("error_status", T.StringType()),
    ("sent_ts", T.TimestampType()),
)

# Raw SNMP messages (no IP or UDP header).
CAPTURES = _schema(
    ("capture_id", T.LongType()),
    ("ts", T.TimestampType()),
    ("routerip", T.LongType()),
    ("cycle_id", T.LongType()),
    ("payload", T.BinaryType()),
)

# Request log of the collector that produced the captures.
ATTEMPTS = _schema(
    ("routerip", T.LongType()),
    ("cycle_id", T.LongType()),
    ("batch_no", T.IntegerType()),
    ("attempt", T.IntegerType()),
    ("request_id", T.LongType()),
    ("sent_ts", T.TimestampType()),
    ("deadline_ts", T.TimestampType()),
)

# Recorded bulk walks, one row per returned value.
WALK_ROWS = _schema(
    ("walk_id", T.LongType()),
    ("routerip", T.LongType()),
    ("cycle_id", T.LongType()),
    ("poll_ts", T.TimestampType()),
    ("request_no", T.IntegerType()),
    ("request_oid", T.StringType()),
    ("error_status", T.StringType()),
    ("pos", T.IntegerType()),
    ("oid", T.StringType()),
    ("type", T.StringType()),
    ("num", COUNTER),
    ("real", T.DoubleType()),
    ("text", T.StringType()),
    ("bytes", T.BinaryType()),
)

# OID lookups against walk snapshots.
PROBES = _schema(
    ("routerip", T.LongType()),
    ("cycle_id", T.LongType()),
    ("oid", T.StringType()),
    ("n", T.IntegerType()),
)

# Raw replies of the collector behind the counter feed, seen on the wire.
FEED_CAPTURES = CAPTURES

# End marks of router runs: the requests and values that the collector sent.
RUN_MARKS = _schema(
    ("routerip", T.LongType()),
    ("cycle_id", T.LongType()),
    ("first_batch", T.IntegerType()),
    ("last_batch", T.IntegerType()),
    ("n_values", T.IntegerType()),
    ("landed_ts", T.TimestampType()),
)

# Billing periods of ports that are not billed by calendar month; an open period has no end.
BILLING_PERIODS = _schema(("name", T.StringType()), ("start_ts", T.TimestampType()), ("end_ts", T.TimestampType()))

TABLES = {
    "routers": ROUTERS,
    "ports": PORTS,
    "ifaces": IFACES,
    "contracts": CONTRACTS,
    "port_state": PORT_STATE,
    "poll_values": POLL_VALUES,
    "poll_outcomes": POLL_OUTCOMES,
    "captures": CAPTURES,
    "attempts": ATTEMPTS,
    "walk_rows": WALK_ROWS,
    "probes": PROBES,
    "feed_captures": FEED_CAPTURES,
    "run_marks": RUN_MARKS,
    "billing_periods": BILLING_PERIODS,
}

# A decoded SNMP value: one typed column per value family.
VARBIND = T.StructType(
    [
        T.StructField("oid", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("num", COUNTER),
        T.StructField("real", T.DoubleType()),
        T.StructField("text", T.StringType()),
        T.StructField("bytes", T.BinaryType()),
    ]
)
