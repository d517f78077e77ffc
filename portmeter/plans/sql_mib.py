"""Reference SQL (DuckDB dialect) stating the results of the MIB walk jobs."""

EXCEPTIONS_SQL = "('NoSuchObject', 'NoSuchInstance', 'EndOfMibView')"


def _norm(col: str) -> str:
    return f"CASE WHEN starts_with({col}, '.') OR {col} = '' THEN {col} ELSE '.' || {col} END"


def _arcs(col: str) -> str:
    return f"list_transform(string_split(ltrim({col}, '.'), '.'), lambda x: TRY_CAST(x AS BIGINT))"


SNAPSHOT_CTE = f"""
snap AS (
  SELECT routerip, cycle_id, noid AS oid, type, num, real, text, bytes, {_arcs('noid')} AS arcs FROM (
    SELECT *, {_norm('oid')} AS noid,
           row_number() OVER (PARTITION BY routerip, cycle_id, {_norm('oid')}
                              ORDER BY walk_id DESC, request_no DESC, pos DESC) AS rk
    FROM walk_rows WHERE type NOT IN {EXCEPTIONS_SQL}
  ) WHERE rk = 1
)"""

IFX = ".1.3.6.1.2.1.31.1.1.1"

SELECT_SUBTREE_SQL = f"""WITH {SNAPSHOT_CTE},
below AS (SELECT * FROM snap WHERE starts_with(oid, '{IFX}.'))
SELECT routerip, cycle_id, oid, type, num, real, text, bytes FROM below
UNION ALL
SELECT s.routerip, s.cycle_id, s.oid, s.type, s.num, s.real, s.text, s.bytes FROM snap s
WHERE s.oid = '{IFX}' AND NOT EXISTS (SELECT 1 FROM below b WHERE b.routerip = s.routerip AND b.cycle_id = s.cycle_id)"""

LOOKUP_OIDS_SQL = f"""WITH {SNAPSHOT_CTE},
p AS (SELECT DISTINCT routerip, cycle_id, {_norm('oid')} AS oid FROM probes)
SELECT p.routerip, p.cycle_id, p.oid, coalesce(s.type, 'NoSuchInstance') AS type, s.num, s.real, s.text, s.bytes
FROM p LEFT JOIN snap s ON s.routerip = p.routerip AND s.cycle_id = p.cycle_id AND s.oid = p.oid"""

NEXT_OIDS_SQL = f"""WITH {SNAPSHOT_CTE},
p AS (SELECT DISTINCT routerip, cycle_id, {_norm('oid')} AS probe_oid, n FROM probes),
ranked AS (SELECT *, row_number() OVER (PARTITION BY routerip, cycle_id ORDER BY arcs) AS r FROM snap),
placed AS (
  SELECT p.*, (SELECT count(*) FROM snap s WHERE s.routerip = p.routerip AND s.cycle_id = p.cycle_id
                                            AND s.arcs <= {_arcs('p.probe_oid')}) AS before FROM p
),
wanted AS (SELECT placed.*, k.rank FROM placed, LATERAL (SELECT unnest(range(1, placed.n + 1)) AS rank) k)
SELECT w.routerip, w.cycle_id, w.probe_oid, w.n, CAST(w.rank AS INTEGER) AS rank,
       coalesce(r.oid, w.probe_oid) AS oid, coalesce(r.type, 'EndOfMibView') AS type, r.num, r.real, r.text, r.bytes
FROM wanted w LEFT JOIN ranked r ON r.routerip = w.routerip AND r.cycle_id = w.cycle_id AND r.r = w.before + w.rank"""

TRIM_WALKS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM walk_rows),
r AS (
  SELECT d.*,
    first_value(CASE WHEN request_no = 0 THEN request_oid END IGNORE NULLS)
      OVER (PARTITION BY walk_id ORDER BY request_no, pos ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS root,
    row_number() OVER (PARTITION BY walk_id ORDER BY request_no, pos) AS rn
  FROM d
),
f AS (
  SELECT *, CASE WHEN type IN {EXCEPTIONS_SQL} THEN 'end' WHEN error_status <> 'noError' THEN 'error'
                 WHEN NOT starts_with(oid, root || '.') THEN 'end' WHEN oid = request_oid THEN 'stalled' END AS reason
  FROM r
),
w AS (
  SELECT walk_id, min(rn) FILTER (WHERE reason IS NOT NULL) AS stop_rn,
         arg_min(reason, rn) FILTER (WHERE reason IS NOT NULL) AS stop,
         bool_or(rn = 1 AND NOT starts_with(oid, root || '.')) AS first_out
  FROM f GROUP BY walk_id
)
SELECT f.walk_id, f.request_no, f.pos, f.oid, coalesce(w.stop, 'none') AS stop, f.type, f.num, f.real, f.text, f.bytes
FROM f JOIN w ON w.walk_id = f.walk_id
WHERE w.stop_rn IS NULL OR f.rn < w.stop_rn OR (w.first_out AND f.oid = f.root)"""

BULK_WALK_SQL = f"""WITH {SNAPSHOT_CTE},
b AS (SELECT *, row_number() OVER (PARTITION BY routerip, cycle_id ORDER BY arcs) - 1 AS place FROM snap WHERE starts_with(oid, '{IFX}.'))
SELECT routerip, cycle_id, CAST(place // 50 AS INTEGER) AS request_no, CAST(place % 50 AS INTEGER) AS pos, oid, type, num, real, text, bytes FROM b"""


def _latest_column(prefix: str, type_filter: str = "TRUE") -> str:
    n = len(prefix)
    return f"""(
  SELECT * FROM (
    SELECT routerip, TRY_CAST(substr(noid, {n + 1}) AS INTEGER) AS snmpid, cycle_id, type, num, text, bytes,
           row_number() OVER (PARTITION BY routerip, TRY_CAST(substr(noid, {n + 1}) AS INTEGER)
                              ORDER BY cycle_id DESC, walk_id DESC, request_no DESC, pos DESC) AS rk
    FROM (SELECT *, {_norm('oid')} AS noid FROM walk_rows)
    WHERE starts_with(noid, '{prefix}') AND {type_filter} AND substr(noid, {n + 1}) NOT LIKE '%.%'
      AND TRY_CAST(substr(noid, {n + 1}) AS INTEGER) IS NOT NULL
  ) WHERE rk = 1
)"""


INTERFACE_NAME_DRIFT_SQL = f"""
WITH w AS {_latest_column(IFX + '.1.', "type = 'OctetString'")},
i AS (SELECT DISTINCT routerip, snmpid, ifname FROM ifaces)
SELECT i.routerip, i.snmpid, i.ifname, coalesce(w.text, lower(hex(w.bytes))) AS walked_name, w.cycle_id
FROM i JOIN w ON w.routerip = i.routerip AND w.snmpid = i.snmpid
WHERE coalesce(w.text, lower(hex(w.bytes))) IS DISTINCT FROM i.ifname"""

DEVICE_REBOOTS_SQL = """
WITH u AS (
  SELECT routerip, cycle_id, num AS uptime FROM (
    SELECT *, row_number() OVER (PARTITION BY routerip, cycle_id ORDER BY walk_id DESC, request_no DESC, pos DESC) AS rk
    FROM walk_rows WHERE (CASE WHEN starts_with(oid, '.') THEN oid ELSE '.' || oid END) = '.1.3.6.1.2.1.1.3.0' AND type = 'TimeTicks'
  ) WHERE rk = 1
),
l AS (SELECT *, lag(cycle_id) OVER w AS prev_cycle_id, lag(uptime) OVER w AS prev_uptime FROM u WINDOW w AS (PARTITION BY routerip ORDER BY cycle_id))
SELECT routerip, cycle_id, prev_cycle_id, uptime, prev_uptime FROM l WHERE uptime < prev_uptime"""


def speed_mismatch_sql(samples_cte: str) -> str:
    return f"""WITH {samples_cte},
sp AS {_latest_column(IFX + '.15.')}
SELECT b.name, b.routerip, b.snmpid, v.contract_speed, CAST(sp.num * 1000000 AS DECIMAL(38,0)) AS if_speed_bps
FROM bound b JOIN inventory v ON v.name = b.name AND v.routerip = b.routerip
JOIN sp ON sp.routerip = b.routerip AND sp.snmpid = b.snmpid
WHERE CAST(v.contract_speed AS DECIMAL(38,0)) > CAST(sp.num * 1000000 AS DECIMAL(38,0))"""


INTERFACE_HISTORY_SQL = f"""WITH trimmed AS ({TRIM_WALKS_SQL}),
walks AS (SELECT DISTINCT walk_id, routerip, cycle_id FROM walk_rows WHERE request_no = 0 AND request_oid = '{IFX}'),
rows AS (SELECT t.*, w.routerip, w.cycle_id FROM trimmed t JOIN walks w USING (walk_id) WHERE t.stop = 'end'),
snaps AS (SELECT routerip, cycle_id, max(walk_id) AS walk_id, row_number() OVER (PARTITION BY routerip ORDER BY cycle_id) AS seq FROM rows GROUP BY routerip, cycle_id),
vals AS (
  SELECT r.routerip, s.seq, r.oid, arg_max(r, struct_pack(a := r.request_no, b := r.pos)) AS v
  FROM rows r JOIN snaps s ON s.walk_id = r.walk_id AND s.routerip = r.routerip AND s.cycle_id = r.cycle_id GROUP BY ALL
),
present AS (
  SELECT n.routerip, n.seq, CAST(substr(n.oid, length('{IFX}.1.') + 1) AS BIGINT) AS snmpid, coalesce(n.v.text, lower(hex(n.v.bytes))) AS ifname,
    CASE WHEN a.v.type = 'OctetString' THEN coalesce(a.v.text, lower(hex(a.v.bytes))) END AS alias, s.v.num AS speed_mbps
  FROM vals n
  LEFT JOIN vals a ON a.routerip = n.routerip AND a.seq = n.seq AND a.oid = '{IFX}.18.' || substr(n.oid, length('{IFX}.1.') + 1)
  LEFT JOIN vals s ON s.routerip = n.routerip AND s.seq = n.seq AND s.oid = '{IFX}.15.' || substr(n.oid, length('{IFX}.1.') + 1)
  WHERE regexp_full_match(n.oid, '{IFX.replace(".", "[.]")}[.]1[.][0-9]+') AND n.v.type = 'OctetString'
),
stretches AS (
  SELECT *, seq - row_number() OVER (PARTITION BY routerip, snmpid, ifname, alias, speed_mbps ORDER BY seq) AS stretch FROM present
)
SELECT p.routerip, p.snmpid, p.ifname, p.alias, p.speed_mbps, min(f.cycle_id) AS valid_from, arg_max(coalesce(n.cycle_id, -1), p.seq) AS valid_to_or_none
FROM stretches p JOIN snaps f ON f.routerip = p.routerip AND f.seq = p.seq LEFT JOIN snaps n ON n.routerip = p.routerip AND n.seq = p.seq + 1
GROUP BY p.routerip, p.snmpid, p.ifname, p.alias, p.speed_mbps, p.stretch"""
INTERFACE_HISTORY_SQL = f"SELECT * EXCLUDE (valid_to_or_none), nullif(valid_to_or_none, -1) AS valid_to FROM ({INTERFACE_HISTORY_SQL})"
