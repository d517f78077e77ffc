"""SNMP message decoding: every value type, headers of all versions, bad payloads.

The payloads are made up for the test with a small BER encoder written here.
"""

import struct
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from portmeter.functions.ber import decode_message


def length(n, long_form=False):
    if n < 0x80 and not long_form:
        return bytes([n])
    b = n.to_bytes(max(1, (n.bit_length() + 7) // 8), "big")
    return bytes([0x80 | len(b)]) + b


def tlv(tag, body, long_form=False):
    return bytes([tag]) + length(len(body), long_form) + body


def integer(v, tag=0x02):
    n = max(1, (v.bit_length() + 8) // 8)
    return tlv(tag, v.to_bytes(n, "big", signed=True))


def unsigned(v, tag):
    b = v.to_bytes(max(1, (v.bit_length() + 7) // 8), "big")
    if b[0] & 0x80:
        b = b"\x00" + b
    return tlv(tag, b)


def oid(text):
    arcs = [int(x) for x in text.strip(".").split(".")]
    body = bytes([arcs[0] * 40 + arcs[1]])
    for a in arcs[2:]:
        chunk = [a & 0x7F]
        a >>= 7
        while a:
            chunk.append(0x80 | (a & 0x7F))
            a >>= 7
        body += bytes(reversed(chunk))
    return tlv(0x06, body)


def varbind(name, value):
    return tlv(0x30, oid(name) + value)


def pdu(tag, request_id, a, b, binds):
    return tlv(tag, integer(request_id) + integer(a) + integer(b) + tlv(0x30, b"".join(binds)))


def v2c(p, community=b"public", version=1):
    return tlv(0x30, integer(version) + tlv(0x04, community) + p)


#: One value of each type: how it is encoded, and the column and content it decodes to (all made up for the test).
VALUES = [
    ("Null", tlv(0x05, b""), None, None),
    ("Integer", integer(-70000), "num", Decimal(-70000)),
    ("Integer", integer(0), "num", Decimal(0)),
    ("Counter64", unsigned(2**64 - 1, 0x46), "num", Decimal(2**64 - 1)),
    ("Counter32", unsigned(77, 0x41), "num", Decimal(77)),
    ("Gauge32", unsigned(40_000_000, 0x42), "num", Decimal(40_000_000)),
    ("TimeTicks", unsigned(360_000, 0x43), "num", Decimal(360_000)),
    ("OctetString", tlv(0x04, "Büro 3".encode()), "bytes", "Büro 3".encode()),
    ("OctetString", tlv(0x04, b""), "bytes", b""),
    ("ObjectIdentifier", oid(".2.5.4000.7"), "text", ".2.5.4000.7"),
    ("IPAddress", tlv(0x40, bytes([198, 51, 100, 23])), "text", "198.51.100.23"),
    ("IPAddress", tlv(0x40, bytes.fromhex("20010db8") + bytes(11) + b"\x05"), "text", "2001:db8::5"),
    ("OpaqueDouble", tlv(0x44, b"\x9f\x79\x08" + struct.pack(">d", -0.1)), "real", -0.1),
    ("OpaqueFloat", tlv(0x44, b"\x9f\x78\x04" + struct.pack(">f", 0.375)), "real", 0.375),
    # The same two without their wrapper: the first byte only says that the type is in the second.
    ("OpaqueFloat", b"\x9f\x78\x04" + struct.pack(">f", 2.5), "real", 2.5),
    ("OpaqueDouble", b"\x9f\x79\x08" + struct.pack(">d", 1e300), "real", 1e300),
    ("EndOfMibView", tlv(0x82, b""), None, None),
    ("NoSuchInstance", tlv(0x81, b""), None, None),
    ("NoSuchObject", tlv(0x80, b""), None, None),
    ("UnknownType", tlv(0x01, b"\xff"), None, None),
    ("UnknownType", tlv(0x46, bytes([1]) * 10), None, None),
]


def test_every_value_type():
    sent = pdu(0xA2, 4242, 0, 0, [varbind(f".1.3.6.1.4.1.8072.{i}", v[1]) for i, v in enumerate(VALUES)])
    message = decode_message(v2c(sent))
    assert (message["status"], message["version"], message["community"]) == ("ok", "2c", "public")
    assert (message["pdu_type"], message["request_id"], message["error_status"]) == ("GetResponse", 4242, "noError")
    for i, (found, (kind, _, column, content)) in enumerate(zip(message["varbinds"], VALUES, strict=True)):
        want = dict.fromkeys(["num", "real", "text", "bytes"]) | {"oid": f".1.3.6.1.4.1.8072.{i}", "type": kind}
        assert found == (want | {column: content} if column else want)


def test_bulk_v1_trap_and_empty_reply():
    bulk = decode_message(v2c(pdu(0xA5, 7, 1, 50, [varbind(".1.3.6.1.2.1.1", tlv(0x05, b""))])))
    assert bulk["pdu_type"] == "GetBulkRequest" and bulk["non_repeaters"] == 1 and bulk["max_repetitions"] == 50
    assert bulk["error_status"] is None and bulk["error_index"] is None
    trap = tlv(0xA4, oid(".1.3.4321") + tlv(0x40, bytes([192, 0, 2, 7])) + integer(6) + integer(55)
               + unsigned(300, 0x43) + tlv(0x30, varbind(".1.3.4321.1", tlv(0x04, b"x"))))
    m = decode_message(v2c(trap, version=0))
    assert m["version"] == "1" and m["pdu_type"] == "Trap" and m["request_id"] is None
    assert m["trap_v1"] == {"enterprise": ".1.3.4321", "agent_address": "192.0.2.7", "generic_trap": 6, "specific_trap": 55, "uptime": 300}
    empty = decode_message(v2c(pdu(0xA2, 1, 0, 0, [])))
    assert empty["status"] == "ok" and empty["varbinds"] == []


def test_v3_report_and_encrypted():
    usm = tlv(0x30, tlv(0x04, b"\x80\x00\x1f\x88") + integer(3) + integer(1234) + tlv(0x04, b"meter") + tlv(0x04, b"") + tlv(0x04, b""))
    head = integer(3) + tlv(0x30, integer(99) + integer(65507) + tlv(0x04, b"\x00") + integer(3)) + tlv(0x04, usm)
    scoped = tlv(0x30, tlv(0x04, b"\x80\x00\x1f\x88") + tlv(0x04, b"") + pdu(0xA8, 5, 0, 0, [varbind(".1.3.6.1.6.3.15.1.1.4.0", unsigned(21, 0x41))]))
    m = decode_message(tlv(0x30, head + scoped))
    assert m["status"] == "ok" and m["version"] == "3" and m["pdu_type"] == "Report" and m["community"] is None
    assert m["v3"]["user"] == "meter" and m["v3"]["boots"] == 3 and m["varbinds"][0]["num"] == Decimal(21)
    enc = decode_message(tlv(0x30, head + tlv(0x04, b"\x01\x02\x03")))
    assert enc["status"] == "encrypted" and enc["varbinds"] is None and enc["v3"]["msg_id"] == 99


def test_lengths_and_bad_payloads():
    good = v2c(pdu(0xA2, 1, 0, 0, [varbind(".1.3.6.1.2.1.1.3.0", unsigned(300, 0x43))]))
    long_form = tlv(0x30, integer(1) + tlv(0x04, b"public") + pdu(0xA2, 1, 0, 0, []), long_form=True)
    assert decode_message(long_form)["status"] == "ok"
    for bad in [b"", b"\x02\x01\x00", good + b"\x00", good[:-1], v2c(pdu(0xAF, 1, 0, 0, [])), v2c(pdu(0xA2, 1, 0, 0, []), version=2)]:
        m = decode_message(bad)
        assert m["status"] == "malformed" and m["reason"] and m["version"] is None


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=200))
def test_random_bytes_never_raise(data):
    m = decode_message(data)
    assert m["status"] in ("ok", "malformed", "encrypted")


@settings(max_examples=100, deadline=None)
@given(st.binary(max_size=60))
def test_corrupted_messages_never_raise(tail):
    good = v2c(pdu(0xA2, 1, 0, 0, [varbind(".1.3.6.1.2.1.1.3.0", unsigned(300, 0x43))]))
    for cut in (5, 11, len(good) - 3):
        decode_message(good[:cut] + tail)


def test_decode_in_spark(spark):
    from portmeter.operators.captures import decode_captures, explode_varbinds, render_values

    good = v2c(pdu(0xA2, 1, 0, 0, [varbind(".1.3.6.1.2.1.31.1.1.1.10.1", unsigned(7654321, 0x46)),
                                    varbind(".1.3.6.1.2.1.31.1.1.1.1.1", tlv(0x04, b"\xc3\xa9t\xc3\xa9")),
                                    varbind(".1.3.6.1.2.1.31.1.1.1.1.2", tlv(0x04, b"\xff\x00"))]))
    import datetime as dt

    t = dt.datetime(2024, 2, 27, tzinfo=dt.timezone.utc)
    caps = spark.createDataFrame(
        [(1, t, 10, 100, good), (1, t, 10, 100, good), (2, t, 10, 100, b"\x30\x00junk")],
        "capture_id bigint, ts timestamp, routerip bigint, cycle_id bigint, payload binary",
    )
    msgs = decode_captures(caps)
    rows = {r.capture_id: r for r in msgs.collect()}
    assert set(rows) == {1, 2} and rows[2].status == "malformed"
    vb = explode_varbinds(msgs)
    r0 = vb.filter("pos = 0").collect()[0]
    assert r0.arcs == [1, 3, 6, 1, 2, 1, 31, 1, 1, 1, 10, 1] and r0.num == Decimal(7654321)
    shown = {r.pos: (r.display, r.is_hex) for r in render_values(vb).collect()}
    assert shown == {0: ("7654321", False), 1: ("été", False), 2: ("ff00", True)}


def test_hostile_payloads_never_fail_a_task(spark):
    """Made-up payloads: random bytes, oversized integers in header fields and values."""
    import datetime as dt
    import random

    from portmeter.operators.captures import decode_captures

    rng = random.Random(7)
    big = tlv(0x02, b"\x7f" + b"\xff" * 12)
    hostile = [
        v2c(pdu(0xA2, 1, 0, 0, [varbind(".1.3.6.1.2.1.1.3.0", big)])),
        v2c(tlv(0xA2, integer(1) + integer(0) + big + tlv(0x30, b""))),
        v2c(tlv(0xA4, oid(".1.2") + tlv(0x40, b"\x01\x02\x03\x04") + big + integer(1) + unsigned(1, 0x43) + tlv(0x30, b""))),
        v2c(pdu(0xA2, 1, 0, 0, [varbind(".1.3.6.1.2.1.1.3.0", tlv(0x02, b"\x80" + b"\x00" * 7))])),
    ] + [bytes(rng.getrandbits(8) for _ in range(rng.randint(0, 120))) for _ in range(400)]
    hostile += [b"\x30" + bytes([len(h)]) + h for h in hostile[4:104] if len(h) < 128]
    t = dt.datetime(2024, 2, 27, tzinfo=dt.timezone.utc)
    caps = spark.createDataFrame(
        [(k, t, 1, 1, p) for k, p in enumerate(hostile)],
        "capture_id bigint, ts timestamp, routerip bigint, cycle_id bigint, payload binary",
    )
    rows = decode_captures(caps).collect()
    assert len(rows) == len(hostile)
    first = {r.capture_id: r for r in rows}
    assert first[0].status == "ok" and first[0].varbinds[0].type == "UnknownType"
    assert first[1].status == "malformed" and first[2].status == "malformed"
    assert first[3].varbinds[0].num == -(2**63)


def test_32_bit_types_keep_their_range():
    for tag, name in ((0x41, "Counter32"), (0x42, "Gauge32"), (0x43, "TimeTicks")):
        binds = [varbind(".1.3.6.1.2.1.1.3.0", unsigned(v, tag)) for v in (2**32 - 1, 2**32)]
        found = decode_message(v2c(pdu(0xA2, 1, 0, 0, binds)))["varbinds"]
        assert [v["type"] for v in found] == [name, "UnknownType"]
