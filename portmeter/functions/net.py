"""IPv4 address and OID expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 64-bit interface octet counters of IF-MIB (ifHCInOctets, ifHCOutOctets), by port index.
IN_OCTETS_OID = ".1.3.6.1.2.1.31.1.1.1.6."
OUT_OCTETS_OID = ".1.3.6.1.2.1.31.1.1.1.10."
# IF-MIB ifXTable entry, ifName column and ifHighSpeed column (Mbit/s).
IFX_ENTRY_OID = ".1.3.6.1.2.1.31.1.1.1"
IFNAME_OID = ".1.3.6.1.2.1.31.1.1.1.1."
IF_HIGH_SPEED_OID = ".1.3.6.1.2.1.31.1.1.1.15."
# MIB-2 root, the default walk root, and sysUpTime.0.
MIB2_OID = ".1.3.6.1.2.1"
SYS_UPTIME_OID = ".1.3.6.1.2.1.1.3.0"
# snmpTrapOID.0 and the linkDown / linkUp notifications, and ifIndex column prefix.
SNMP_TRAP_OID = ".1.3.6.1.6.3.1.1.4.1.0"
LINK_DOWN_OID = ".1.3.6.1.6.3.1.1.5.3"
LINK_UP_OID = ".1.3.6.1.6.3.1.1.5.4"
IF_INDEX_OID = ".1.3.6.1.2.1.2.2.1.1."
# usmStats counters reported by an SNMPv3 engine (Report PDUs), suffixes 1 to 6.
USM_STATS_OID = ".1.3.6.1.6.3.15.1.1."

# Value types whose value is an integer.
INTEGER_TYPES = ("Counter64", "Counter32", "Gauge32", "TimeTicks", "Integer", "Uinteger32")
# Exception markers a varbind may carry in place of a value.
EXCEPTION_TYPES = ("NoSuchObject", "NoSuchInstance", "EndOfMibView")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def inet_ntoa(ip) -> Column:
    """Dotted IPv4 text of an integer address, most significant byte first."""
    ip = _col(ip)
    return F.concat_ws(
        ".",
        *[F.shiftright(ip, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)],
    )


def inet_aton(text) -> Column:
    """Integer value of a dotted IPv4 address; null when it is not one."""
    parts = F.split(_col(text), r"\.")
    value = F.aggregate(parts, F.lit(0).cast("bigint"), lambda acc, x: acc * 256 + x.try_cast("bigint"))
    ok = (F.size(parts) == 4) & F.forall(parts, lambda x: x.rlike(r"^[0-9]{1,3}$") & (x.cast("int") <= 255))
    return F.when(ok, value)


def normalize_oid(oid) -> Column:
    """OID text with a leading dot; an empty OID or '.' stays as given."""
    oid = _col(oid)
    return F.when(oid.startswith(".") | (oid == ""), oid).otherwise(F.concat(F.lit("."), oid))


def normalize_root(root: str) -> str:
    """Walk root as the walk API takes it: empty or '.' means MIB-2; a leading dot is added."""
    if root in ("", "."):
        return MIB2_OID
    return root if root.startswith(".") else "." + root


def oid_arcs(oid) -> Column:
    """Numeric arcs of a dotted OID ('.1.3.6' gives [1, 3, 6]); arrays sort in OID order."""
    oid = _col(oid)
    body = F.regexp_replace(oid, r"^\.", "")
    return F.when(body == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(body, r"\."), lambda x: x.try_cast("bigint"))
    )


def counter_oid(direction, snmpid) -> Column:
    """Inbound or outbound 64-bit octet counter OID of an interface index."""
    return F.concat(
        F.when(_col(direction) == "in", F.lit(IN_OCTETS_OID)).otherwise(F.lit(OUT_OCTETS_OID)),
        _col(snmpid).cast("string"),
    )
