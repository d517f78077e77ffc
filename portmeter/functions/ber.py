"""Decoder of SNMP messages (BER, ITU-T X.690; RFCs 1157, 3412, 3416).

This is the per-row helper behind ``decode_captures``; it runs inside Arrow
batches on the executors.  ``decode_message(payload)`` returns a dict with the
header fields, the varbinds and a ``status``:

* ``ok``        - the message decoded;
* ``encrypted`` - SNMPv3 with an encrypted scoped PDU (header only);
* ``malformed`` - anything else, with a ``reason``.

Rules: the payload is one SEQUENCE whose declared length covers the payload
exactly (no trailing bytes); the PDU and the varbind list also fill their
parents exactly.  Short and long length forms are accepted, minimal or not.
An unknown PDU tag is an error, an unknown value type is not.  Integers go to
``num`` (decimal up to 2^64 - 1), octet strings to ``bytes``, OIDs and
addresses to ``text``, Opaque floats and doubles to ``real``.  Nothing is
authenticated or decrypted.
"""

from __future__ import annotations

import ipaddress
import struct
from decimal import Decimal

# SNMP protocol versions by their wire value.
VERSIONS = {0: "1", 1: "2c", 3: "3"}

# PDU tags (context-specific, constructed) and their names.
PDU_TYPES = {
    0xA0: "GetRequest",
    0xA1: "GetNextRequest",
    0xA2: "GetResponse",
    0xA3: "SetRequest",
    0xA4: "Trap",
    0xA5: "GetBulkRequest",
    0xA6: "InformRequest",
    0xA7: "SNMPv2Trap",
    0xA8: "Report",
}

# error-status values of RFC 3416, in order from 0.
ERROR_STATUS = [
    "noError", "tooBig", "noSuchName", "badValue", "readOnly", "genErr", "noAccess", "wrongType",
    "wrongLength", "wrongEncoding", "wrongValue", "noCreation", "inconsistentValue",
    "resourceUnavailable", "commitFailed", "undoFailed", "authorizationError", "notWritable",
    "inconsistentName",
]

# Value tags and their type names.
INTEGER = 0x02
OCTET_STRING = 0x04
NULL = 0x05
OBJECT_IDENTIFIER = 0x06
SEQUENCE = 0x30
IP_ADDRESS = 0x40
COUNTER32 = 0x41
GAUGE32 = 0x42
TIME_TICKS = 0x43
OPAQUE = 0x44
COUNTER64 = 0x46
OPAQUE_FLOAT = 0x78
OPAQUE_DOUBLE = 0x79
EXCEPTIONS = {0x80: "NoSuchObject", 0x81: "NoSuchInstance", 0x82: "EndOfMibView"}
MAX_32_BIT = 2**32 - 1
UNSIGNED = {COUNTER32: "Counter32", GAUGE32: "Gauge32", COUNTER64: "Counter64"}
EXTENSION = 0x1F  # low bits of a tag byte announcing that the type is in the next byte

MAX_UNSIGNED = (1 << 64) - 1
MIN_SIGNED = -(1 << 63)


class Malformed(Exception):
    """The payload breaks the message structure."""


def _length(buf: bytes, i: int, end: int) -> tuple[int, int]:
    """Read a BER length at ``i``; returns (length, index of the contents)."""
    if i >= end:
        raise Malformed("truncated length")
    first = buf[i]
    i += 1
    if first < 0x80:
        return first, i
    n = first & 0x7F
    if n == 0 or i + n > end:
        raise Malformed("bad length")
    value = int.from_bytes(buf[i : i + n], "big")
    return value, i + n


def _tlv(buf: bytes, i: int, end: int) -> tuple[int, int, int]:
    """Read one element at ``i``; returns (tag, contents start, contents end)."""
    if i >= end:
        raise Malformed("truncated element")
    tag = buf[i]
    length, start = _length(buf, i + 1, end)
    stop = start + length
    if stop > end:
        raise Malformed("element longer than its container")
    return tag, start, stop


def _expect(buf: bytes, i: int, end: int, tag: int, what: str) -> tuple[int, int]:
    t, s, e = _tlv(buf, i, end)
    if t != tag:
        raise Malformed(f"expected {what}")
    return s, e


def _signed(b: bytes) -> int:
    if not b:
        raise Malformed("empty integer")
    return int.from_bytes(b, "big", signed=True)


def _unsigned(b: bytes) -> int | None:
    """Unsigned big-endian value; None when it exceeds 64 bits."""
    v = int.from_bytes(b, "big", signed=False)
    return v if v <= MAX_UNSIGNED else None


def oid_text(b: bytes) -> str:
    """Dotted OID text with a leading dot.

    The first byte carries the first two arcs (x * 40 + y); the others are
    base-128 with at most five bytes per arc.  An empty OID is ``.0``.
    """
    if not b:
        return ".0"
    arcs = [b[0] // 40, b[0] % 40]
    v = 0
    n = 0
    for byte in b[1:]:
        v = (v << 7) | (byte & 0x7F)
        n += 1
        if n > 5:
            raise Malformed("OID arc too long")
        if not byte & 0x80:
            arcs.append(v)
            v = 0
            n = 0
    if n:
        raise Malformed("truncated OID arc")
    return "." + ".".join(str(a) for a in arcs)


def _value(buf: bytes, start: int, end: int) -> dict:
    """Decode one varbind value element spanning [start, end)."""
    tag = buf[start]
    if tag & EXTENSION == EXTENSION and end - start >= 2:
        start += 1
        tag = buf[start]
    length, cs = _length(buf, start + 1, end)
    ce = cs + length
    if ce > end:
        raise Malformed("value longer than its varbind")
    body = buf[cs:ce]
    out = {"type": "UnknownType", "num": None, "real": None, "text": None, "bytes": None}
    if tag == INTEGER:
        if not body or length > 9:
            return out
        v = _signed(body)
        if not MIN_SIGNED <= v <= MAX_UNSIGNED:
            return out
        out.update(type="Integer", num=Decimal(v))
    elif tag == OCTET_STRING:
        out.update(type="OctetString", bytes=bytes(body))
    elif tag == NULL:
        out.update(type="Null")
    elif tag == OBJECT_IDENTIFIER:
        try:
            out.update(type="ObjectIdentifier", text=oid_text(body))
        except Malformed:
            return out
    elif tag == IP_ADDRESS:
        if length == 0:
            out.update(type="IPAddress")
        elif length == 4:
            out.update(type="IPAddress", text=".".join(str(x) for x in body))
        elif length == 16:
            out.update(type="IPAddress", text=str(ipaddress.IPv6Address(bytes(body))))
    elif tag in UNSIGNED:
        v = _unsigned(body)
        if v is not None and (v <= MAX_32_BIT or tag == COUNTER64):
            out.update(type=UNSIGNED[tag], num=Decimal(v))
    elif tag == TIME_TICKS:
        v = _unsigned(body)
        if v is not None and v <= MAX_32_BIT:
            out.update(type="TimeTicks", num=Decimal(v))
    elif tag == OPAQUE:
        if length == 0:
            return out
        try:
            return _value(buf, cs, ce)
        except Malformed:
            return out
    elif tag == OPAQUE_FLOAT and length == 4:
        out.update(type="OpaqueFloat", real=struct.unpack(">f", body)[0])
    elif tag == OPAQUE_DOUBLE and length == 8:
        out.update(type="OpaqueDouble", real=struct.unpack(">d", body)[0])
    elif tag in EXCEPTIONS:
        out.update(type=EXCEPTIONS[tag])
    return out


def _varbinds(buf: bytes, start: int, end: int) -> list[dict]:
    s, e = _expect(buf, start, end, SEQUENCE, "varbind list")
    if e != end:
        raise Malformed("varbind list length mismatch")
    out = []
    i = s
    while i < e:
        vs, ve = _expect(buf, i, e, SEQUENCE, "varbind")
        os_, oe = _expect(buf, vs, ve, OBJECT_IDENTIFIER, "varbind name")
        oid = oid_text(buf[os_:oe])
        if oe >= ve:
            raise Malformed("varbind without value")
        v = _value(buf, oe, ve)
        v["oid"] = oid
        out.append(v)
        i = ve
    return out


INT32 = (-(1 << 31), (1 << 31) - 1)


def _int_field(buf: bytes, i: int, end: int, what: str, bounds: tuple[int, int] = INT32) -> tuple[int, int]:
    """A header INTEGER; values outside ``bounds`` break the message."""
    s, e = _expect(buf, i, end, INTEGER, what)
    v = _signed(buf[s:e])
    if not bounds[0] <= v <= bounds[1]:
        raise Malformed(f"{what} out of range")
    return v, e


def _octets(buf: bytes, i: int, end: int, what: str) -> tuple[bytes, int]:
    s, e = _expect(buf, i, end, OCTET_STRING, what)
    return bytes(buf[s:e]), e


def _text(b: bytes) -> str:
    return b.decode("utf-8", errors="replace")


def _pdu(buf: bytes, i: int, end: int, msg: dict) -> None:
    tag, s, e = _tlv(buf, i, end)
    if e != end:
        raise Malformed("PDU length mismatch")
    if tag not in PDU_TYPES:
        raise Malformed("unknown PDU type")
    msg["pdu_type"] = PDU_TYPES[tag]
    if tag == 0xA4:
        es, ee = _expect(buf, s, e, OBJECT_IDENTIFIER, "enterprise")
        enterprise = oid_text(buf[es:ee])
        at, as_, ae = _tlv(buf, ee, e)
        if at != IP_ADDRESS:
            raise Malformed("expected agent address")
        agent = ".".join(str(x) for x in buf[as_:ae]) if ae - as_ == 4 else None
        generic, j = _int_field(buf, ae, e, "generic trap")
        specific, j = _int_field(buf, j, e, "specific trap")
        ts, ts_s, ts_e = _tlv(buf, j, e)
        if ts != TIME_TICKS:
            raise Malformed("expected time stamp")
        uptime = _unsigned(buf[ts_s:ts_e])
        msg["trap_v1"] = {
            "enterprise": enterprise,
            "agent_address": agent,
            "generic_trap": generic,
            "specific_trap": specific,
            "uptime": None if uptime is None or uptime > MAX_32_BIT else uptime,
        }
        msg["varbinds"] = _varbinds(buf, ts_e, e)
        return
    rs, re_ = _expect(buf, s, e, INTEGER, "request id")
    msg["request_id"] = int.from_bytes(buf[rs:re_], "big", signed=False) & 0xFFFFFFFF
    a, j = _int_field(buf, re_, e, "error status")
    b, j = _int_field(buf, j, e, "error index")
    if tag == 0xA5:
        msg["non_repeaters"], msg["max_repetitions"] = a, b
    else:
        msg["error_status"] = ERROR_STATUS[a] if 0 <= a < len(ERROR_STATUS) else f"error({a})"
        msg["error_index"] = b
    msg["varbinds"] = _varbinds(buf, j, e)


def _v3(buf: bytes, i: int, end: int, msg: dict) -> None:
    gs, ge = _expect(buf, i, end, SEQUENCE, "global data")
    msg_id, j = _int_field(buf, gs, ge, "message id")
    max_size, j = _int_field(buf, j, ge, "max size")
    flags, j = _octets(buf, j, ge, "flags")
    model, j = _int_field(buf, j, ge, "security model")
    sec, k = _octets(buf, ge, end, "security parameters")
    v3 = {
        "msg_id": msg_id,
        "max_size": max_size,
        "flags": flags[0] if flags else None,
        "security_model": model,
        "engine_id": None,
        "boots": None,
        "time": None,
        "user": None,
        "context_engine_id": None,
        "context_name": None,
    }
    msg["v3"] = v3
    if sec:
        us, ue = _expect(sec, 0, len(sec), SEQUENCE, "security parameters")
        engine, m = _octets(sec, us, ue, "engine id")
        boots, m = _int_field(sec, m, ue, "engine boots")
        etime, m = _int_field(sec, m, ue, "engine time")
        user, m = _octets(sec, m, ue, "user name")
        v3.update(engine_id=engine, boots=boots, time=etime, user=_text(user))
    tag, s, e = _tlv(buf, k, end)
    if e != end:
        raise Malformed("scoped PDU length mismatch")
    if tag == OCTET_STRING:
        msg["status"] = "encrypted"
        return
    if tag != SEQUENCE:
        raise Malformed("expected scoped PDU")
    ce, m = _octets(buf, s, e, "context engine id")
    cn, m = _octets(buf, m, e, "context name")
    v3.update(context_engine_id=ce, context_name=_text(cn))
    _pdu(buf, m, e, msg)


def decode_message(payload: bytes | None) -> dict:
    """Decode one SNMP message; never raises."""
    msg = {
        "status": "ok", "reason": None, "version": None, "community": None, "pdu_type": None,
        "request_id": None, "error_status": None, "error_index": None, "non_repeaters": None,
        "max_repetitions": None, "trap_v1": None, "v3": None, "varbinds": None,
    }
    try:
        if not payload:
            raise Malformed("empty payload")
        buf = bytes(payload)
        if buf[0] != SEQUENCE:
            raise Malformed("not a sequence")
        s, e = _expect(buf, 0, len(buf), SEQUENCE, "message")
        if e != len(buf):
            raise Malformed("message length mismatch")
        version, j = _int_field(buf, s, e, "version")
        if version not in VERSIONS:
            raise Malformed("unknown version")
        msg["version"] = VERSIONS[version]
        if version == 3:
            _v3(buf, j, e, msg)
        else:
            community, j = _octets(buf, j, e, "community")
            msg["community"] = _text(community)
            _pdu(buf, j, e, msg)
    except (Malformed, IndexError, ValueError, struct.error) as err:
        out = {k: None for k in msg}
        out["status"] = "malformed"
        out["reason"] = str(err) if isinstance(err, Malformed) else "bad encoding"
        return out
    return msg
