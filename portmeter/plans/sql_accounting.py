"""Reference SQL (DuckDB dialect) stating the results of the poll and accounting jobs.

The statements use whole-history windows per port and brute-force as-of
lookups; they are the plain definitions the chunked Spark jobs must match.
"""

from portmeter.plans.sql_inventory import INTEGER_TYPES_SQL, INVENTORY_CTE
from portmeter.plans.sql_mib import speed_mismatch_sql

SAMPLES_CTE = f"""{INVENTORY_CTE},
bound AS (
  SELECT v.name, v.routerip, min(r.snmpid) AS snmpid FROM inventory v
  JOIN resolved r ON v.name = r.name AND v.routerip = r.routerip GROUP BY v.name, v.routerip
),
failed AS (SELECT DISTINCT routerip, cycle_id FROM poll_outcomes WHERE outcome <> 'ok'),
kept AS (
  SELECT * FROM poll_values v
  WHERE NOT EXISTS (SELECT 1 FROM failed f WHERE f.routerip = v.routerip AND f.cycle_id = v.cycle_id)
),
wanted AS (
  SELECT name, routerip, 'in' AS dir, '.1.3.6.1.2.1.31.1.1.1.6.' || CAST(snmpid AS VARCHAR) AS oid FROM bound
  UNION ALL
  SELECT name, routerip, 'out', '.1.3.6.1.2.1.31.1.1.1.10.' || CAST(snmpid AS VARCHAR) FROM bound
),
ranked AS (
  SELECT w.name, w.dir, k.*,
         row_number() OVER (PARTITION BY w.name, k.cycle_id, w.dir ORDER BY k.batch_no DESC, k.pos DESC) AS rk
  FROM wanted w JOIN kept k ON k.routerip = w.routerip AND k.oid = w.oid
),
picked AS (SELECT * FROM ranked WHERE rk = 1),
samples AS (
  SELECT i.name, i.routerip, i.cycle_id,
    greatest(i.poll_ts, o.poll_ts) AS poll_ts, greatest(i.received_ts, o.received_ts) AS received_ts,
    CAST(CASE WHEN i.type IN {INTEGER_TYPES_SQL} AND i.num IS NOT NULL THEN i.num ELSE 0 END AS DECIMAL(20,0)) AS in_octets,
    CAST(CASE WHEN o.type IN {INTEGER_TYPES_SQL} AND o.num IS NOT NULL THEN o.num ELSE 0 END AS DECIMAL(20,0)) AS out_octets,
    NOT (i.type IN {INTEGER_TYPES_SQL} AND i.num IS NOT NULL AND o.type IN {INTEGER_TYPES_SQL} AND o.num IS NOT NULL) AS coerced
  FROM picked i JOIN picked o ON i.name = o.name AND i.cycle_id = o.cycle_id AND i.dir = 'in' AND o.dir = 'out'
  WHERE i.type <> 'OctetString' AND o.type <> 'OctetString'
)"""

DELTAS_CTE = f"""{SAMPLES_CTE},
uniq AS (
  SELECT * EXCLUDE (rk2) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY name, poll_ts ORDER BY cycle_id) AS rk2 FROM samples s
  ) WHERE rk2 = 1
),
slotted AS (SELECT *, to_timestamp(floor(epoch(poll_ts) / 300) * 300) AS slot FROM uniq),
seq AS (
  SELECT s.*, lag(in_octets) OVER w AS l_in, lag(out_octets) OVER w AS l_out, lag(slot) OVER w AS l_slot,
         row_number() OVER w AS rn
  FROM slotted s WINDOW w AS (PARTITION BY name ORDER BY poll_ts)
),
prevs AS (
  SELECT s.name, s.routerip, s.cycle_id, s.poll_ts, s.received_ts, s.slot, s.in_octets, s.out_octets, s.coerced, s.rn,
    CASE WHEN s.rn = 1 THEN coalesce(ps.input, 0) ELSE s.l_in END AS prev_in,
    CASE WHEN s.rn = 1 THEN coalesce(ps.output, 0) ELSE s.l_out END AS prev_out,
    CASE WHEN s.rn = 1 THEN ps.changed_mod ELSE s.l_slot END AS prev_slot,
    (s.rn = 1 AND ps.name IS NULL) AS first_sample
  FROM seq s LEFT JOIN port_state ps ON ps.name = s.name
),
deltas AS (
  SELECT name, routerip, cycle_id, poll_ts, received_ts, slot, in_octets, out_octets,
    CAST(prev_in AS DECIMAL(20,0)) AS prev_in, CAST(prev_out AS DECIMAL(20,0)) AS prev_out, prev_slot,
    CAST(in_octets - prev_in AS DECIMAL(21,0)) AS d_in, CAST(out_octets - prev_out AS DECIMAL(21,0)) AS d_out,
    CAST(in_octets - prev_in AS DOUBLE) * 8 / 300 AS in_bps, CAST(out_octets - prev_out AS DOUBLE) * 8 / 300 AS out_bps,
    first_sample, (in_octets < prev_in OR out_octets < prev_out) AS counter_reset,
    CAST((epoch(slot) - epoch(prev_slot)) / 300 - 1 AS INTEGER) AS gap_slots, coerced, rn,
    CAST(CASE WHEN in_octets > prev_in AND prev_in > 0 THEN in_octets - prev_in ELSE 0 END AS DECIMAL(21,0)) AS vol_in,
    CAST(CASE WHEN out_octets > prev_out AND prev_out > 0 THEN out_octets - prev_out ELSE 0 END AS DECIMAL(21,0)) AS vol_out
  FROM prevs
),
flags AS (
  SELECT d.*, v.contract_speed,
    (d.prev_slot IS NOT NULL AND month(timezone('UTC', d.poll_ts)) <> month(timezone('UTC', d.prev_slot))) AS month_reset,
    coalesce(v.contract_speed IS NOT NULL
             AND greatest(d.d_in, d.d_out) * 8 > CAST(v.contract_speed AS DECIMAL(20,0)) * 300, false) AS burst,
    dayofmonth(last_day(timezone('UTC', d.poll_ts))) * 4320 AS allowance
  FROM deltas d LEFT JOIN inventory v ON v.name = d.name
),
epochs AS (
  SELECT f.*, sum(CASE WHEN month_reset THEN 1 ELSE 0 END)
                OVER (PARTITION BY name ORDER BY poll_ts ROWS UNBOUNDED PRECEDING) AS epoch_no
  FROM flags f
),
ledger AS (
  SELECT e.*, CAST(
    CASE WHEN e.epoch_no = 0
         THEN coalesce(ps.contract_remain, first_value(e.allowance) OVER (PARTITION BY e.name ORDER BY e.poll_ts))
         ELSE first_value(e.allowance) OVER (PARTITION BY e.name, e.epoch_no ORDER BY e.poll_ts) END
    - 300 * sum(CASE WHEN e.burst AND NOT e.month_reset THEN 1 ELSE 0 END)
              OVER (PARTITION BY e.name, e.epoch_no ORDER BY e.poll_ts ROWS UNBOUNDED PRECEDING) AS BIGINT) AS contract_remain
  FROM epochs e LEFT JOIN port_state ps ON ps.name = e.name
)"""

ATTACH_COUNTERS_SQL = f"WITH {SAMPLES_CTE} SELECT name, routerip, cycle_id, poll_ts, received_ts, in_octets, out_octets, coerced FROM samples"

ALIGN_SLOTS_SQL = f"WITH {SAMPLES_CTE} SELECT name, cycle_id, poll_ts, to_timestamp(floor(epoch(poll_ts) / 300) * 300) AS slot FROM samples"

DROP_FAILED_POLLS_SQL = """
SELECT DISTINCT v.* FROM poll_values v
WHERE NOT EXISTS (SELECT 1 FROM poll_outcomes o WHERE o.outcome <> 'ok' AND o.routerip = v.routerip AND o.cycle_id = v.cycle_id)
"""

NUMERIC_VALUES_SQL = f"""
SELECT DISTINCT routerip, cycle_id, batch_no, pos, oid,
  CAST(CASE WHEN type IN {INTEGER_TYPES_SQL} AND num IS NOT NULL THEN num ELSE 0 END AS DECIMAL(20,0)) AS value,
  NOT (type IN {INTEGER_TYPES_SQL} AND num IS NOT NULL) AS coerced
FROM poll_values WHERE type <> 'OctetString'
"""

DUPLICATE_POLL_ROWS_SQL = """
SELECT routerip, cycle_id, batch_no, pos, count(*) AS copies FROM poll_values GROUP BY ALL HAVING count(*) >= 2
"""

POLL_SUCCESS_RATE_SQL = """
SELECT routerip, CAST(timezone('UTC', sent_ts) AS DATE) AS day, count(*) AS n_requests,
  count(*) FILTER (WHERE outcome = 'ok') AS n_ok, count(*) FILTER (WHERE outcome = 'timeout') AS n_timeout,
  count(*) FILTER (WHERE outcome = 'error') AS n_error,
  count(*) FILTER (WHERE outcome = 'ok') / count(*) AS ok_ratio
FROM (SELECT DISTINCT * FROM poll_outcomes) GROUP BY ALL
"""

ROUTER_OUTAGES_SQL = """
WITH runs AS (
  SELECT routerip, cycle_id, bool_or(outcome <> 'ok') AS failed, min(sent_ts) AS s, max(sent_ts) AS e
  FROM (SELECT DISTINCT * FROM poll_outcomes) GROUP BY ALL
),
isl AS (
  SELECT *, row_number() OVER (PARTITION BY routerip ORDER BY cycle_id)
          - row_number() OVER (PARTITION BY routerip, failed ORDER BY cycle_id) AS g FROM runs
)
SELECT routerip, min(cycle_id) AS first_cycle_id, max(cycle_id) AS last_cycle_id, count(*) AS n_runs,
       min(s) AS start_ts, max(e) AS end_ts
FROM isl WHERE failed GROUP BY routerip, g
"""

REJECTED_SAMPLES_SQL = f"""WITH {SAMPLES_CTE},
runs AS (SELECT routerip, cycle_id, bool_or(outcome <> 'ok') AS failed FROM poll_outcomes GROUP BY ALL),
pr AS (SELECT b.name, b.routerip, r.cycle_id, r.failed FROM bound b JOIN runs r ON r.routerip = b.routerip)
SELECT pr.name, pr.cycle_id, pr.routerip,
  CASE WHEN pr.failed THEN 'failed_run'
       WHEN i.name IS NULL OR o.name IS NULL THEN 'missing' ELSE 'text' END AS reason
FROM pr
LEFT JOIN picked i ON i.name = pr.name AND i.cycle_id = pr.cycle_id AND i.dir = 'in'
LEFT JOIN picked o ON o.name = pr.name AND o.cycle_id = pr.cycle_id AND o.dir = 'out'
WHERE NOT EXISTS (SELECT 1 FROM samples s WHERE s.name = pr.name AND s.cycle_id = pr.cycle_id)
"""

COUNTER_DELTAS_SQL = f"""WITH {DELTAS_CTE}
SELECT name, cycle_id, poll_ts, slot, in_octets, out_octets, prev_in, prev_out, prev_slot, d_in, d_out,
       in_bps, out_bps, first_sample, counter_reset, gap_slots, coerced FROM deltas"""

PORT_BUDGET_SQL = f"""WITH {DELTAS_CTE}
SELECT name, cycle_id, poll_ts, slot, month_reset, burst, contract_remain FROM ledger"""

ACCOUNTING_BACKFILL_SQL = f"""WITH {DELTAS_CTE}
SELECT name, cycle_id, poll_ts, slot, in_octets, out_octets, d_in, d_out, vol_in, vol_out, in_bps, out_bps,
       first_sample, counter_reset, month_reset, burst, gap_slots, contract_remain, coerced FROM ledger"""

TRAFFIC_VOLUME_SQL = f"""WITH {DELTAS_CTE}
SELECT name, CAST(timezone('UTC', poll_ts) AS DATE) AS day, CAST(sum(vol_in) AS DECIMAL(38,0)) AS vol_in,
       CAST(sum(vol_out) AS DECIMAL(38,0)) AS vol_out, count(*) AS n_samples FROM deltas GROUP BY ALL"""

PERIOD_VOLUME_SQL = f"""WITH {DELTAS_CTE},
m AS (SELECT name, date_trunc('month', CAST(timezone('UTC', poll_ts) AS DATE)) AS period, sum(vol_in) AS i, sum(vol_out) AS o
      FROM deltas GROUP BY ALL)
SELECT m.name, CAST(m.period AS DATE) AS period,
  CAST(m.i + CASE WHEN date_trunc('month', CAST(timezone('UTC', ps.changed_mod) AS DATE)) = m.period THEN ps.input_period ELSE 0 END AS DECIMAL(38,0)) AS vol_in,
  CAST(m.o + CASE WHEN date_trunc('month', CAST(timezone('UTC', ps.changed_mod) AS DATE)) = m.period THEN ps.output_period ELSE 0 END AS DECIMAL(38,0)) AS vol_out
FROM m LEFT JOIN port_state ps ON ps.name = m.name"""

RUNNING_VOLUME_SQL = f"""WITH {DELTAS_CTE}
SELECT d.name, d.cycle_id, d.poll_ts, d.vol_in, d.vol_out,
  CAST(sum(d.vol_in) OVER w + CASE WHEN CAST(timezone('UTC', ps.changed_mod) AS DATE) = CAST(timezone('UTC', d.poll_ts) AS DATE) THEN ps.input_day ELSE 0 END AS DECIMAL(38,0)) AS day_in,
  CAST(sum(d.vol_out) OVER w + CASE WHEN CAST(timezone('UTC', ps.changed_mod) AS DATE) = CAST(timezone('UTC', d.poll_ts) AS DATE) THEN ps.output_day ELSE 0 END AS DECIMAL(38,0)) AS day_out
FROM deltas d LEFT JOIN port_state ps ON ps.name = d.name
WINDOW w AS (PARTITION BY d.name, CAST(timezone('UTC', d.poll_ts) AS DATE) ORDER BY d.poll_ts ROWS UNBOUNDED PRECEDING)"""

COUNTER_RESETS_SQL = f"""WITH {DELTAS_CTE}
SELECT name, cycle_id, poll_ts,
  CASE WHEN d_in < 0 AND d_out < 0 THEN 'both' WHEN d_in < 0 THEN 'in' ELSE 'out' END AS direction, d_in, d_out, coerced
FROM deltas WHERE counter_reset"""

MISSED_POLLS_SQL = f"""WITH {DELTAS_CTE}
SELECT name, count(*) AS n_samples,
  count(*) FILTER (WHERE rn > 1 AND gap_slots > 0) AS n_gaps,
  CAST(coalesce(sum(gap_slots) FILTER (WHERE rn > 1 AND gap_slots > 0), 0) AS BIGINT) AS missed_slots,
  CAST(coalesce(max(gap_slots) FILTER (WHERE rn > 1 AND gap_slots > 0), 0) AS INTEGER) AS max_gap,
  count(*) FILTER (WHERE gap_slots = -1) AS repeat_slots
FROM deltas GROUP BY name"""

GROUP_LOAD_CTE = f"""{DELTAS_CTE},
members AS (
  SELECT v.name, v.group_id FROM inventory v JOIN contracts c ON c.id = v.group_id WHERE v.group_id > 0
),
cycles AS (SELECT DISTINCT slot FROM deltas),
member_cycles AS (SELECT m.group_id, m.name, c.slot FROM members m, cycles c),
latest AS (
  SELECT mc.group_id, mc.name, mc.slot, arg_max(d.d_in, d.poll_ts) AS d_in, arg_max(d.d_out, d.poll_ts) AS d_out
  FROM member_cycles mc LEFT JOIN deltas d ON d.name = mc.name AND d.slot <= mc.slot
  GROUP BY mc.group_id, mc.name, mc.slot
),
gload AS (
  SELECT l.group_id, l.slot,
    CAST(sum(coalesce(l.d_in, ps.input - ps.input_p, 0)) AS DECIMAL(38,0)) AS sum_in,
    CAST(sum(coalesce(l.d_out, ps.output - ps.output_p, 0)) AS DECIMAL(38,0)) AS sum_out
  FROM latest l LEFT JOIN port_state ps ON ps.name = l.name GROUP BY l.group_id, l.slot
),
gflags AS (
  SELECT g.*, c.contract_speed, c.contract_remain AS opening,
    coalesce(lag(g.slot) OVER (PARTITION BY g.group_id ORDER BY g.slot), c.last_upd) AS prev_upd,
    CAST(greatest(g.sum_in, g.sum_out) AS DOUBLE) * 8 / 300 AS last_speed,
    dayofmonth(last_day(timezone('UTC', g.slot))) * 4320 AS allowance,
    NOT coalesce(CAST(c.contract_speed AS DECIMAL(20,0)) * 300 > greatest(g.sum_in, g.sum_out) * 8, false) AS burst
  FROM gload g JOIN contracts c ON c.id = g.group_id
),
gepochs AS (
  SELECT f.*, (f.prev_upd IS NOT NULL AND month(timezone('UTC', f.slot)) <> month(timezone('UTC', f.prev_upd))) AS month_reset
  FROM gflags f
),
gepochs2 AS (
  SELECT e.*, sum(CASE WHEN month_reset THEN 1 ELSE 0 END) OVER (PARTITION BY group_id ORDER BY slot ROWS UNBOUNDED PRECEDING) AS epoch_no
  FROM gepochs e
),
gledger AS (
  SELECT group_id, slot, last_speed, month_reset, burst, CAST(
    CASE WHEN epoch_no = 0 THEN opening
         ELSE first_value(allowance) OVER (PARTITION BY group_id, epoch_no ORDER BY slot) END
    - 300 * sum(CASE WHEN burst AND NOT month_reset THEN 1 ELSE 0 END)
              OVER (PARTITION BY group_id, epoch_no ORDER BY slot ROWS UNBOUNDED PRECEDING) AS BIGINT) AS contract_remain,
    slot AS last_upd
  FROM gepochs2
)"""

GROUP_LOAD_SQL = f"WITH {GROUP_LOAD_CTE} SELECT group_id, slot, sum_in, sum_out, CAST(greatest(sum_in, sum_out) AS DOUBLE) * 8 / 300 AS last_speed FROM gload"

GROUP_BUDGET_SQL = f"WITH {GROUP_LOAD_CTE} SELECT * FROM gledger"

MONTHLY_CTE = f"""{DELTAS_CTE},
lm AS (SELECT *, CAST(date_trunc('month', CAST(timezone('UTC', poll_ts) AS DATE)) AS DATE) AS month,
              CAST(timezone('UTC', poll_ts) AS DATE) AS day FROM ledger)"""

PORT_MONTH_SUMMARY_SQL = f"""WITH {MONTHLY_CTE}
SELECT name, month, count(*) AS n_samples, count(*) FILTER (WHERE burst) AS n_burst,
  CAST(sum(vol_in) AS DECIMAL(38,0)) AS vol_in, CAST(sum(vol_out) AS DECIMAL(38,0)) AS vol_out,
  min(contract_remain) AS min_remain, arg_max(contract_remain, poll_ts) AS end_remain
FROM lm GROUP BY name, month"""

BUDGET_EXHAUSTED_PORTS_SQL = f"""WITH {MONTHLY_CTE},
m AS (
  SELECT name, month, min(poll_ts) FILTER (WHERE contract_remain <= 0) AS first_ts,
         arg_max(contract_remain, poll_ts) AS end_remain
  FROM lm GROUP BY name, month
)
SELECT m.name, m.month, m.first_ts, m.end_remain,
  (SELECT count(*) FROM lm WHERE lm.name = m.name AND lm.month = m.month AND lm.burst AND lm.poll_ts >= m.first_ts) AS n_over
FROM m WHERE m.first_ts IS NOT NULL"""

BURST_EVENTS_SQL = f"""WITH {DELTAS_CTE},
b AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY poll_ts)
          - row_number() OVER (PARTITION BY name, burst ORDER BY poll_ts) AS g
  FROM ledger
)
SELECT name, min(poll_ts) AS start_ts, max(poll_ts) AS end_ts, count(*) AS n_polls,
  max(greatest(in_bps, out_bps)) AS peak_bps, 300 * count(*) FILTER (WHERE NOT month_reset) AS charged_seconds
FROM b WHERE burst GROUP BY name, g"""

PORT_UTILISATION_DAILY_SQL = f"""WITH {MONTHLY_CTE}
SELECT name, day, avg(greatest(in_bps, out_bps)) AS mean_bps, max(greatest(in_bps, out_bps)) AS peak_bps,
  CASE WHEN contract_speed IS NULL OR contract_speed = 0 THEN NULL ELSE avg(greatest(in_bps, out_bps)) / contract_speed END AS mean_util,
  CASE WHEN contract_speed IS NULL OR contract_speed = 0 THEN NULL ELSE max(greatest(in_bps, out_bps)) / contract_speed END AS peak_util
FROM lm WHERE NOT counter_reset GROUP BY name, day, contract_speed"""

AVERAGE_LOAD_SQL = f"""WITH {DELTAS_CTE},
bounds AS (SELECT epoch(max(slot)) + 300 AS e FROM deltas),
names AS (SELECT DISTINCT name FROM deltas),
buckets AS (SELECT to_timestamp(b.e - 3600 + 300 * t.i) AS bucket FROM bounds b, range(12) t(i)),
grid AS (SELECT n.name, k.bucket FROM names n, buckets k)
SELECT g.name, g.bucket, avg(d.in_bps) AS in_avg, avg(d.out_bps) AS out_avg
FROM grid g LEFT JOIN deltas d ON d.name = g.name AND d.slot = g.bucket AND NOT d.counter_reset
GROUP BY g.name, g.bucket"""

TRAFFIC_CTE = f"""{MONTHLY_CTE},
tv AS (SELECT name, day, sum(vol_in) AS vol_in, sum(vol_out) AS vol_out FROM lm GROUP BY name, day)"""

TOP_PORTS_BY_VOLUME_SQL = f"""WITH {TRAFFIC_CTE}
SELECT day, CAST(rnk AS INTEGER) AS rank, name, total FROM (
  SELECT day, name, CAST(vol_in + vol_out AS DECIMAL(38,0)) AS total,
         row_number() OVER (PARTITION BY day ORDER BY vol_in + vol_out DESC, name) AS rnk
  FROM tv
) WHERE rnk <= 10"""

ROUTER_VOLUME_ROLLUP_SQL = f"""WITH {TRAFFIC_CTE}
SELECT v.routerip, t.day, CAST(sum(t.vol_in) AS DECIMAL(38,0)) AS vol_in, CAST(sum(t.vol_out) AS DECIMAL(38,0)) AS vol_out,
       count(DISTINCT t.name) AS n_ports
FROM tv t JOIN inventory v ON v.name = t.name GROUP BY ROLLUP (v.routerip, t.day)"""

GROUP_MEMBER_SHARE_SQL = f"""WITH {TRAFFIC_CTE},
members AS (SELECT v.name, v.group_id FROM inventory v JOIN contracts c ON c.id = v.group_id WHERE v.group_id > 0),
x AS (SELECT m.group_id, t.day, t.name, CAST(t.vol_in + t.vol_out AS DECIMAL(38,0)) AS total FROM tv t JOIN members m ON m.name = t.name)
SELECT group_id, day, name, total,
  CASE WHEN sum(total) OVER (PARTITION BY group_id, day) = 0 THEN NULL
       ELSE CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY group_id, day) AS DOUBLE) END AS share
FROM x"""

GROUP_MONTH_SUMMARY_SQL = f"""WITH {GROUP_LOAD_CTE}
SELECT group_id, CAST(date_trunc('month', CAST(timezone('UTC', slot) AS DATE)) AS DATE) AS month, count(*) AS n_cycles,
  count(*) FILTER (WHERE burst) AS n_burst, max(last_speed) AS max_speed, arg_max(contract_remain, slot) AS end_remain
FROM gledger GROUP BY ALL"""

LATE_SAMPLES_SQL = f"""WITH {SAMPLES_CTE},
a AS (
  SELECT *, max(poll_ts) OVER (PARTITION BY name ORDER BY received_ts, poll_ts, cycle_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM samples
)
SELECT name, cycle_id, poll_ts, received_ts, latest AS latest_poll_ts,
       (epoch_us(received_ts) - epoch_us(poll_ts)) / 1e6 AS delay_s
FROM a WHERE poll_ts <= latest"""

DISTINCT_PORTS_EXACT_SQL = f"""WITH {SAMPLES_CTE}
SELECT routerip, CAST(timezone('UTC', poll_ts) AS DATE) AS day, count(DISTINCT name) AS n_ports FROM samples GROUP BY ALL"""



def _state_after(deltas_cte: str) -> str:
    """Port state after folding the ledger of ``deltas_cte`` into the stored state."""
    return f"""WITH {deltas_cte},
lm AS (SELECT *, CAST(date_trunc('month', CAST(timezone('UTC', poll_ts) AS DATE)) AS DATE) AS month,
              CAST(timezone('UTC', poll_ts) AS DATE) AS day FROM ledger),
last AS (SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY name ORDER BY poll_ts DESC) AS rk_last FROM lm l) WHERE rk_last = 1),
day_tot AS (SELECT name, day, sum(vol_in) AS di, sum(vol_out) AS dout FROM lm GROUP BY name, day),
mon_tot AS (SELECT name, month, sum(vol_in) AS mi, sum(vol_out) AS mout FROM lm GROUP BY name, month),
fresh AS (
  SELECT l.name, l.in_octets AS input, l.out_octets AS output, l.prev_in AS input_p, l.prev_out AS output_p,
    CAST(d.di + CASE WHEN CAST(timezone('UTC', ps.changed_mod) AS DATE) = l.day THEN ps.input_day ELSE 0 END AS DECIMAL(38,0)) AS input_day,
    CAST(d.dout + CASE WHEN CAST(timezone('UTC', ps.changed_mod) AS DATE) = l.day THEN ps.output_day ELSE 0 END AS DECIMAL(38,0)) AS output_day,
    CAST(m.mi + CASE WHEN CAST(date_trunc('month', CAST(timezone('UTC', ps.changed_mod) AS DATE)) AS DATE) = l.month THEN ps.input_period ELSE 0 END AS DECIMAL(38,0)) AS input_period,
    CAST(m.mout + CASE WHEN CAST(date_trunc('month', CAST(timezone('UTC', ps.changed_mod) AS DATE)) AS DATE) = l.month THEN ps.output_period ELSE 0 END AS DECIMAL(38,0)) AS output_period,
    l.contract_remain, l.poll_ts AS changed, l.slot AS changed_mod, l.prev_slot AS changed_mod_p
  FROM last l JOIN day_tot d ON d.name = l.name AND d.day = l.day JOIN mon_tot m ON m.name = l.name AND m.month = l.month
  LEFT JOIN port_state ps ON ps.name = l.name
)
SELECT * FROM fresh
UNION ALL
SELECT name, input, output, input_p, output_p, input_day, output_day, input_period, output_period,
       contract_remain, changed, changed_mod, changed_mod_p
FROM port_state WHERE name NOT IN (SELECT name FROM fresh)"""


LATEST_RUN = "(SELECT max(cycle_id) FROM poll_values)"
ONE_RUN_DELTAS_CTE = DELTAS_CTE.replace(
    "SELECT * FROM poll_values v\n", f"SELECT * FROM poll_values v WHERE v.cycle_id = {LATEST_RUN} AND\n"
).replace("  WHERE NOT EXISTS (SELECT 1 FROM failed f", "  NOT EXISTS (SELECT 1 FROM failed f")

WRITE_STATE_SQL = _state_after(DELTAS_CTE)
ACCOUNTING_RUN_SQL = _state_after(ONE_RUN_DELTAS_CTE)

GROUP_BACKFILL_SQL = f"""WITH {GROUP_LOAD_CTE},
lastg AS (SELECT * FROM (SELECT g.*, row_number() OVER (PARTITION BY group_id ORDER BY slot DESC) AS rk_g FROM gledger g) WHERE rk_g = 1)
SELECT c.id, c.contract_speed,
  CASE WHEN l.group_id IS NULL THEN c.contract_remain ELSE l.contract_remain END AS contract_remain,
  CASE WHEN l.group_id IS NULL THEN c.last_speed ELSE l.last_speed END AS last_speed,
  CASE WHEN l.group_id IS NULL THEN c.last_upd ELSE l.last_upd END AS last_upd
FROM contracts c LEFT JOIN lastg l ON l.group_id = c.id"""

GROUP_SETTLEMENT_RUN_SQL = f"""WITH {ONE_RUN_DELTAS_CTE},
members AS (SELECT v.name, v.group_id FROM inventory v JOIN contracts c ON c.id = v.group_id WHERE v.group_id > 0),
sums AS (
  SELECT m.group_id, sum(coalesce(d.d_in, ps.input - ps.input_p, 0)) AS si, sum(coalesce(d.d_out, ps.output - ps.output_p, 0)) AS so
  FROM members m LEFT JOIN deltas d ON d.name = m.name LEFT JOIN port_state ps ON ps.name = m.name GROUP BY m.group_id
),
t AS (SELECT to_timestamp(floor({LATEST_RUN} / 300) * 300) AS t)
SELECT c.id, c.contract_speed,
  CAST(CASE WHEN s.group_id IS NULL THEN c.contract_remain
       WHEN c.last_upd IS NOT NULL AND month(timezone('UTC', c.last_upd)) <> month(timezone('UTC', t.t))
         THEN dayofmonth(last_day(timezone('UTC', t.t))) * 4320
       WHEN coalesce(CAST(c.contract_speed AS DECIMAL(20,0)) * 300 > greatest(s.si, s.so) * 8, false) THEN c.contract_remain
       ELSE c.contract_remain - 300 END AS BIGINT) AS contract_remain,
  CASE WHEN s.group_id IS NULL THEN c.last_speed ELSE CAST(greatest(s.si, s.so) AS DOUBLE) * 8 / 300 END AS last_speed,
  CASE WHEN s.group_id IS NULL THEN c.last_upd ELSE t.t END AS last_upd
FROM contracts c LEFT JOIN sums s ON s.group_id = c.id, t"""

POLL_INGEST_SQL = f"""
WITH k AS ({DROP_FAILED_POLLS_SQL}),
n AS (SELECT *, count(*) OVER (PARTITION BY routerip, cycle_id, batch_no, pos) AS c FROM k)
SELECT routerip, cycle_id, poll_ts, batch_no, pos, oid, type, num, text, received_ts, CAST(timezone('UTC', poll_ts) AS DATE) AS day
FROM n WHERE c = 1 AND type = 'Counter64' AND num IS NOT NULL
  AND (starts_with(oid, '.1.3.6.1.2.1.31.1.1.1.6.') OR starts_with(oid, '.1.3.6.1.2.1.31.1.1.1.10.'))"""

STREAM_POLL_HEALTH_SQL = """
SELECT routerip, to_timestamp(floor(epoch(sent_ts) / 3600) * 3600) AS hour, count(*) AS n_requests,
  count(*) FILTER (WHERE outcome = 'ok') AS n_ok, count(*) FILTER (WHERE outcome <> 'ok') AS n_failed
FROM (SELECT DISTINCT * FROM poll_outcomes) GROUP BY ALL"""


def _rate(col: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN '     nan' ELSE printf('%8.2f', CAST(round(CAST({col} AS DECIMAL(38,18)), 2) AS DOUBLE)) END"


EXPORT_LOAD_REPORT_SQL = f"""
SELECT name, bucket,
  strftime(timezone('UTC', bucket), '%a %b ') || lpad(CAST(dayofmonth(timezone('UTC', bucket)) AS VARCHAR), 2, ' ')
  || strftime(timezone('UTC', bucket), ' %H:%M:%S %Y') || ',' || {_rate('in_avg')} || ',' || {_rate('out_avg')} || ' ' AS line
FROM ({AVERAGE_LOAD_SQL})"""

SPEED_MISMATCH_SQL = speed_mismatch_sql(SAMPLES_CTE)

RUN_ASSEMBLY_SQL = """
WITH o AS (SELECT DISTINCT routerip, cycle_id, batch_no, outcome FROM poll_outcomes),
v AS (SELECT routerip, cycle_id, batch_no, pos, max(received_ts) AS received_ts FROM poll_values GROUP BY ALL),
m AS (SELECT DISTINCT * FROM run_marks),
landed AS (SELECT routerip, cycle_id, batch_no FROM o UNION SELECT routerip, cycle_id, batch_no FROM v),
stray AS (
  SELECT DISTINCT routerip, cycle_id FROM landed l
  WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.routerip = l.routerip AND m.cycle_id = l.cycle_id AND l.batch_no BETWEEN m.first_batch AND m.last_batch)
),
runs AS (SELECT routerip, cycle_id FROM landed UNION SELECT routerip, cycle_id FROM m),
ro AS (SELECT routerip, cycle_id, count(DISTINCT batch_no) AS n, bool_or(outcome <> 'ok') AS failed FROM o GROUP BY ALL),
rv AS (SELECT routerip, cycle_id, count(*) AS n, max(received_ts) AS ts FROM v GROUP BY ALL),
rm AS (SELECT routerip, cycle_id, sum(last_batch - first_batch + 1) AS n_req, sum(n_values) AS n_val, max(landed_ts) AS ts FROM m GROUP BY ALL),
j AS (
  SELECT routerip, cycle_id, coalesce(ro.n, 0) AS n_requests, CAST(coalesce(rm.n_req, 0) AS BIGINT) AS want_requests,
    coalesce(rv.n, 0) AS n_values, CAST(coalesce(rm.n_val, 0) AS BIGINT) AS want_values, coalesce(ro.failed, false) AS failed,
    CASE WHEN rm.n_req IS NULL OR stray.cycle_id IS NOT NULL THEN 'unmarked'
         WHEN coalesce(ro.n, 0) < rm.n_req OR coalesce(rv.n, 0) < rm.n_val THEN 'short' ELSE 'complete' END AS status,
    greatest(rv.ts, rm.ts) AS ts
  FROM runs LEFT JOIN ro USING (routerip, cycle_id) LEFT JOIN rv USING (routerip, cycle_id) LEFT JOIN rm USING (routerip, cycle_id)
  LEFT JOIN stray USING (routerip, cycle_id)
)
SELECT * EXCLUDE (ts), CASE WHEN status = 'complete' THEN ts END AS complete_ts FROM j"""

LOAD_ARCHIVE_SQL = f"""WITH {DELTAS_CTE},
r AS (SELECT unnest([300, 1800, 7200, 86400]) AS resolution)
SELECT name, CAST(resolution AS INTEGER) AS resolution, to_timestamp(floor(epoch(slot) / resolution) * resolution) AS bucket, count(*) AS n_samples,
  CAST(sum(d_in) AS DOUBLE) * 8 / 300 / count(*) AS in_avg, CAST(sum(d_out) AS DOUBLE) * 8 / 300 / count(*) AS out_avg,
  max(in_bps) AS in_max, max(out_bps) AS out_max
FROM deltas, r WHERE NOT counter_reset GROUP BY ALL"""

BILLING_STATEMENT_SQL = f"""WITH {DELTAS_CTE},
own AS (SELECT DISTINCT b.* FROM billing_periods b JOIN inventory v ON v.name = b.name WHERE end_ts IS NULL OR end_ts > start_ts),
months AS (SELECT DISTINCT name, date_trunc('month', timezone('UTC', poll_ts)) AS m FROM ledger WHERE name NOT IN (SELECT name FROM own)),
periods AS (
  SELECT name, start_ts, end_ts FROM own
  UNION ALL SELECT name, timezone('UTC', m), timezone('UTC', m + INTERVAL 1 MONTH) FROM months
),
s AS (
  SELECT p.name, p.start_ts, p.end_ts, count(l.name) AS n_samples, coalesce(sum(l.vol_in), 0) AS vol_in, coalesce(sum(l.vol_out), 0) AS vol_out,
    300 * count(*) FILTER (WHERE l.burst AND NOT coalesce(l.prev_slot < p.start_ts, false)) AS charged
  FROM periods p LEFT JOIN ledger l ON l.name = p.name AND l.poll_ts >= p.start_ts AND (p.end_ts IS NULL OR l.poll_ts < p.end_ts)
  GROUP BY ALL
)
SELECT name, start_ts AS period_start, end_ts AS period_end, n_samples, CAST(vol_in AS DECIMAL(38,0)) AS vol_in, CAST(vol_out AS DECIMAL(38,0)) AS vol_out,
  charged AS charged_seconds, CAST(floor((epoch(end_ts) - epoch(start_ts)) / 20) - charged AS BIGINT) AS contract_remain
FROM s"""

CONTRACT_ADVICE_SQL = f"""WITH {MONTHLY_CTE},
offers AS (SELECT DISTINCT contract_speed AS v FROM inventory WHERE contract_speed > 0),
months AS (SELECT name, month, any_value(contract_speed) AS speed FROM lm GROUP BY ALL),
costs AS (
  SELECT m.name, m.month, o.v, (SELECT 300 * count(*) FROM lm l WHERE l.name = m.name AND l.month = m.month AND NOT l.month_reset
                                AND greatest(l.d_in, l.d_out) * 8 > CAST(o.v AS DECIMAL(20,0)) * 300) AS charged
  FROM months m, offers o
),
advice AS (SELECT name, month, min(v) AS v, arg_min(charged, v) AS charged FROM costs WHERE charged <= dayofmonth(last_day(month)) * 4320 GROUP BY ALL)
SELECT m.name, m.month, m.speed AS current_speed,
  (SELECT 300 * count(*) FROM lm l WHERE l.name = m.name AND l.month = m.month AND NOT l.month_reset
   AND greatest(l.d_in, l.d_out) * 8 > CAST(m.speed AS DECIMAL(20,0)) * 300) AS current_charged,
  a.v AS advised_speed, a.charged AS advised_charged
FROM months m LEFT JOIN advice a ON a.name = m.name AND a.month = m.month"""

ON_TIME_DELTAS_CTE = DELTAS_CTE.replace(
    "FROM samples s\n", """FROM (
      SELECT * FROM (SELECT *, max(poll_ts) OVER (PARTITION BY name ORDER BY received_ts, poll_ts, cycle_id
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM samples)
      WHERE latest IS NULL OR poll_ts > latest) s\n"""
)
LEDGER_REPAIR_SQL = f"""
SELECT name, cycle_id, coalesce(n.poll_ts, o.poll_ts) AS poll_ts,
  CASE WHEN o.poll_ts IS NULL THEN 'added' WHEN n.poll_ts IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.vol_in AS old_vol_in, n.vol_in AS new_vol_in, o.vol_out AS old_vol_out, n.vol_out AS new_vol_out,
  o.burst AS old_burst, n.burst AS new_burst, o.contract_remain AS old_contract_remain, n.contract_remain AS new_contract_remain
FROM ({ACCOUNTING_BACKFILL_SQL.replace(DELTAS_CTE, ON_TIME_DELTAS_CTE)}) o FULL JOIN ({ACCOUNTING_BACKFILL_SQL}) n USING (name, cycle_id)
WHERE o IS DISTINCT FROM n"""
