"""Reference SQL (DuckDB dialect) stating the results of the inventory jobs.

Each constant reads the input tables as views named after them.  They are
plain statements of what the Spark jobs return, used to test them.
"""

INTEGER_TYPES_SQL = "('Counter64','Counter32','Gauge32','TimeTicks','Integer','Uinteger32')"

INVENTORY_CTE = """
inventory AS (
  SELECT name, any_value(routerip) AS routerip, any_value(ref) AS ref, any_value(ifname) AS ifname,
         any_value(ifip) AS ifip, any_value(group_id) AS group_id, any_value(contract_speed) AS contract_speed
  FROM (SELECT DISTINCT * FROM ports) GROUP BY name HAVING count(*) = 1
),
by_ifname AS (
  SELECT DISTINCT p.name, p.routerip, i.snmpid FROM ports p
  JOIN ifaces i ON p.routerip = i.routerip AND p.ifname = i.ifname WHERE p.ref = 'ifname'
),
by_ifip AS (
  SELECT DISTINCT p.name, p.routerip, i.snmpid FROM ports p
  JOIN ifaces i ON p.routerip = i.routerip AND p.ifip = i.ifip WHERE p.ref = 'ifip'
),
resolved AS (SELECT * FROM by_ifname UNION SELECT * FROM by_ifip)
"""

READ_INVENTORY_SQL = f"WITH {INVENTORY_CTE} SELECT * FROM inventory"
RESOLVE_BY_IFNAME_SQL = f"WITH {INVENTORY_CTE} SELECT * FROM by_ifname"
RESOLVE_BY_IFIP_SQL = f"WITH {INVENTORY_CTE} SELECT * FROM by_ifip"
RESOLVE_PORTS_SQL = f"WITH {INVENTORY_CTE} SELECT * FROM resolved"

COUNTER_OIDS_SQL = f"""WITH {INVENTORY_CTE}
SELECT name, routerip, snmpid, 'in' AS direction, '.1.3.6.1.2.1.31.1.1.1.6.' || CAST(snmpid AS VARCHAR) AS oid FROM resolved
UNION ALL
SELECT name, routerip, snmpid, 'out', '.1.3.6.1.2.1.31.1.1.1.10.' || CAST(snmpid AS VARCHAR) FROM resolved
"""

POLL_BATCHES_SQL = f"""WITH oids AS ({COUNTER_OIDS_SQL}),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY routerip ORDER BY name COLLATE "C", snmpid, direction = 'out') - 1 AS i FROM oids
)
SELECT routerip, CAST(i // 20 AS INTEGER) AS batch_no, list(oid ORDER BY i) AS oids, CAST(count(*) AS INTEGER) AS n_oids
FROM numbered GROUP BY routerip, i // 20
"""

LIST_DEVICES_SQL = """
SELECT r.routerip,
       CAST(r.routerip // 16777216 AS VARCHAR) || '.' || CAST((r.routerip // 65536) % 256 AS VARCHAR) || '.' ||
       CAST((r.routerip // 256) % 256 AS VARCHAR) || '.' || CAST(r.routerip % 256 AS VARCHAR) AS ip_text,
       coalesce(d.snmp_ro, 'load') AS snmp_ro
FROM (SELECT DISTINCT routerip FROM ports) r LEFT JOIN routers d ON d.ip = r.routerip
"""

POLL_PLANNING_SQL = f"""
SELECT b.routerip, d.ip_text, d.snmp_ro, b.batch_no, b.oids, b.n_oids
FROM ({POLL_BATCHES_SQL}) b JOIN ({LIST_DEVICES_SQL}) d ON b.routerip = d.routerip
"""

UNMATCHED_PORTS_SQL = f"""WITH {INVENTORY_CTE}
SELECT DISTINCT name, routerip, ref,
  CASE WHEN ref IS NULL OR ref NOT IN ('ifname', 'ifip') THEN 'bad_ref' ELSE 'no_interface' END AS reason
FROM ports p WHERE NOT EXISTS (SELECT 1 FROM resolved r WHERE r.name = p.name)
"""

AMBIGUOUS_PORT_BINDINGS_SQL = f"""WITH {INVENTORY_CTE}
SELECT name, routerip, CAST(count(DISTINCT snmpid) AS INTEGER) AS n_matches,
       list(DISTINCT snmpid ORDER BY snmpid) AS snmpids, min(snmpid) AS chosen_snmpid
FROM resolved GROUP BY name, routerip HAVING count(DISTINCT snmpid) >= 2
"""

ORPHAN_INTERFACES_SQL = f"""WITH {INVENTORY_CTE}
SELECT DISTINCT routerip, snmpid, ifname FROM ifaces i
WHERE NOT EXISTS (SELECT 1 FROM resolved r WHERE r.routerip = i.routerip AND r.snmpid = i.snmpid)
"""

INVENTORY_VALIDATION_SQL = f"""WITH {INVENTORY_CTE},
rows_ AS (SELECT name, routerip, ref, ifname, ifip, group_id, contract_speed, count(*) AS copies FROM ports GROUP BY ALL),
per AS (
  SELECT name,
    sum(CASE WHEN copies > 1 THEN copies ELSE 0 END) AS repeated_row,
    CASE WHEN count(*) > 1 THEN sum(copies) ELSE 0 END AS conflicting_rows,
    sum(CASE WHEN ref IS NULL OR ref NOT IN ('ifname', 'ifip') THEN copies ELSE 0 END) AS bad_ref,
    sum(CASE WHEN contract_speed IS NULL OR contract_speed = 0 THEN copies ELSE 0 END) AS null_speed,
    sum(CASE WHEN group_id > 0 AND group_id NOT IN (SELECT id FROM contracts WHERE id IS NOT NULL) THEN copies ELSE 0 END) AS unknown_group,
    CASE WHEN name IN (SELECT name FROM resolved) THEN 0 ELSE sum(copies) END AS unresolved
  FROM rows_ GROUP BY name
)
SELECT name, problem, CAST(n AS BIGINT) AS n_rows FROM (
  UNPIVOT per ON repeated_row, conflicting_rows, bad_ref, null_speed, unknown_group, unresolved
  INTO NAME problem VALUE n
) WHERE n > 0
"""

INVENTORY_REPAIR_SQL = f"""WITH {INVENTORY_CTE},
unbound AS (SELECT *, lower(trim(ref, ' ')) AS rule FROM inventory WHERE name NOT IN (SELECT name FROM resolved)),
hits AS (
  SELECT u.name, i.snmpid, 'ifname' AS rule, i.ifname AS spelling FROM unbound u JOIN ifaces i ON i.routerip = u.routerip
   AND lower(trim(i.ifname, ' ')) = lower(trim(u.ifname, ' ')) WHERE u.rule = 'ifname'
  UNION ALL
  SELECT u.name, i.snmpid, 'ifip', u.ifname FROM unbound u JOIN ifaces i ON i.routerip = u.routerip AND i.ifip = u.ifip WHERE u.rule = 'ifip'
),
lowest AS (SELECT name, min(snmpid) AS snmpid, CAST(count(DISTINCT snmpid) AS INTEGER) AS n FROM hits GROUP BY name)
SELECT u.name, u.routerip, coalesce(l.n, 0) AS n_matches, l.snmpid, any_value(h.rule) AS new_ref, min(h.spelling) AS new_ifname
FROM unbound u LEFT JOIN lowest l ON l.name = u.name LEFT JOIN hits h ON h.name = u.name AND h.snmpid = l.snmpid
GROUP BY u.name, u.routerip, l.n, l.snmpid"""
