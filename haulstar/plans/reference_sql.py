"""Plain SQL statements of the core queries, written independently of the DataFrame code.

They run on any SQL engine that has the landed tables as views under their own names (DuckDB
dialect), and the test suite compares each catalog query with its statement. They spell the
rules out row by row, so they also document what each query returns.
"""

from __future__ import annotations

# Typed shipments, one row per shipment, the quarantine split and the enriched shipment fact.
REFINEMENT_CTES = r"""
WITH s AS (
  SELECT *,
    regexp_replace(pickup_ts, '^\s+|\s+$', '', 'g') AS p_txt,
    regexp_replace(delivery_ts, '^\s+|\s+$', '', 'g') AS d_txt,
    regexp_replace(weight_kg, '^\s+|\s+$', '', 'g') AS w_txt,
    regexp_replace(linehaul_cost_eur, '^\s+|\s+$', '', 'g') AS l_txt,
    regexp_replace(fuel_surcharge_pct, '^\s+|\s+$', '', 'g') AS f_txt,
    regexp_replace(customer_revenue_eur, '^\s+|\s+$', '', 'g') AS r_txt,
    lower(regexp_replace(on_time_flag, '^\s+|\s+$', '', 'g')) AS o_txt,
    regexp_replace(landing_date, '^\s+|\s+$', '', 'g') AS ld_txt
  FROM landing_shipments
),
typed AS (
  SELECT shipment_id, lane_id, carrier_id, service_type,
    CASE WHEN regexp_full_match(p_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(p_txt, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN p_txt ELSE p_txt || 'Z' END AS TIMESTAMPTZ)) END AS pickup_ts,
    CASE WHEN regexp_full_match(d_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(d_txt, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN d_txt ELSE d_txt || 'Z' END AS TIMESTAMPTZ)) END AS delivery_ts,
    CASE WHEN regexp_full_match(w_txt, '[+-]?[0-9]+') THEN TRY_CAST(w_txt AS INTEGER) END AS weight_kg,
    CASE WHEN regexp_full_match(l_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(l_txt AS DOUBLE) END AS linehaul_cost_eur,
    CASE WHEN regexp_full_match(f_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f_txt AS DOUBLE) END AS fuel_surcharge_pct,
    CASE WHEN regexp_full_match(r_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(r_txt AS DOUBLE) END AS customer_revenue_eur,
    CASE WHEN o_txt = 'true' THEN TRUE WHEN o_txt = 'false' THEN FALSE END AS on_time_flag,
    status,
    CASE WHEN regexp_full_match(ld_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ld_txt AS DATE) END AS landing_date
  FROM s
),
typed_hours AS (
  SELECT *, (floor(epoch_us(delivery_ts) / 1000000) - floor(epoch_us(pickup_ts) / 1000000)) / 3600.0 AS transit_hours
  FROM typed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY
    landing_date DESC NULLS LAST, pickup_ts DESC NULLS LAST, lane_id ASC NULLS LAST, carrier_id ASC NULLS LAST,
    service_type ASC NULLS LAST, delivery_ts ASC NULLS LAST, weight_kg ASC NULLS LAST,
    linehaul_cost_eur ASC NULLS LAST, fuel_surcharge_pct ASC NULLS LAST, customer_revenue_eur ASC NULLS LAST,
    on_time_flag ASC NULLS LAST, status ASC NULLS LAST, transit_hours ASC NULLS LAST) AS rn
  FROM typed_hours
),
deduped AS (
  SELECT shipment_id, lane_id, carrier_id, service_type, pickup_ts, delivery_ts, weight_kg, linehaul_cost_eur,
         fuel_surcharge_pct, customer_revenue_eur, on_time_flag, status, landing_date, transit_hours
  FROM ranked WHERE rn = 1
),
carrier_rows AS (
  SELECT DISTINCT * FROM landing_carriers
),
carriers AS (
  SELECT carrier_id, carrier_name, home_country,
    CASE WHEN regexp_full_match(regexp_replace(fleet_size, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(fleet_size, '^\s+|\s+$', '', 'g') AS INTEGER) END AS fleet_size
  FROM carrier_rows
),
known AS (SELECT DISTINCT carrier_id FROM carriers WHERE carrier_id IS NOT NULL),
tagged AS (
  SELECT d.*,
    CASE WHEN d.weight_kg IS NOT NULL AND d.weight_kg <= 0 THEN 'invalid_weight'
         WHEN d.carrier_id IS NOT NULL AND d.carrier_id NOT IN (SELECT carrier_id FROM known) THEN 'unknown_carrier'
    END AS quarantine_reason
  FROM deduped d
),
accepted AS (
  SELECT * EXCLUDE (quarantine_reason) FROM tagged WHERE quarantine_reason IS NULL
),
lanes AS (
  SELECT lane_id, origin_city, dest_city,
    CASE WHEN regexp_full_match(regexp_replace(distance_km, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(distance_km, '^\s+|\s+$', '', 'g') AS INTEGER) END AS distance_km,
    CASE WHEN regexp_full_match(regexp_replace(std_transit_hours, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(std_transit_hours, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS std_transit_hours
  FROM (SELECT DISTINCT * FROM landing_lanes)
),
costed AS (
  SELECT a.*, l.distance_km, l.origin_city, l.dest_city, l.std_transit_hours,
    round(CAST(a.linehaul_cost_eur AS DECIMAL(18, 6)) * (1 + CAST(a.fuel_surcharge_pct AS DECIMAL(18, 6))), 2) AS cost_dec
  FROM accepted a JOIN lanes l ON a.lane_id = l.lane_id
  WHERE a.status = 'Delivered'
),
fact AS (
  SELECT shipment_id,
    CAST(strftime(pickup_ts, '%Y%m%d') AS INTEGER) AS date_key,
    lane_id, carrier_id, service_type, pickup_ts, delivery_ts, transit_hours, weight_kg, distance_km,
    CAST(cost_dec AS DOUBLE) AS total_cost_eur,
    customer_revenue_eur,
    CAST(round(CAST(customer_revenue_eur AS DECIMAL(18, 6)) - cost_dec, 2) AS DOUBLE) AS margin_eur,
    CAST(CASE WHEN distance_km <> 0 THEN sign(cost_dec) * sign(distance_km)
              * ((abs(CAST(cost_dec * 100 AS HUGEINT)) * 20 + abs(distance_km)) // (2 * abs(distance_km))) * 0.001 END
         AS DOUBLE) AS cost_per_km_eur,
    on_time_flag, origin_city, dest_city, std_transit_hours
  FROM costed
)
"""

SILVER_SHIPMENTS_SQL = REFINEMENT_CTES + "SELECT * FROM accepted"

REJECTED_SHIPMENTS_SQL = REFINEMENT_CTES + """
SELECT * EXCLUDE (quarantine_reason), quarantine_reason, TIMESTAMP '2026-07-01 02:00:00' AS quarantined_at
FROM tagged WHERE quarantine_reason IS NOT NULL
"""

SHIPMENT_FACT_SQL = REFINEMENT_CTES + """
SELECT shipment_id, date_key, lane_id, carrier_id, service_type, pickup_ts, delivery_ts, transit_hours,
       weight_kg, distance_km, total_cost_eur, customer_revenue_eur, margin_eur, cost_per_km_eur, on_time_flag
FROM fact
"""

# Lane view: profitability, rank with gaps, deciles with a lane-id tie-break, reprice flag.
REPRICE_LANES_SQL = REFINEMENT_CTES + """
, agg AS (
  SELECT lane_id, origin_city, dest_city, CAST(count(*) AS INTEGER) AS shipments,
    CAST(sum(CAST(margin_eur AS DECIMAL(18, 2))) AS DOUBLE) AS margin_eur,
    CAST(sum(CAST(margin_eur AS DECIMAL(18, 2))) AS DOUBLE)
      / NULLIF(CAST(sum(CAST(customer_revenue_eur AS DECIMAL(18, 6))) AS DOUBLE), 0) AS margin_pct,
    avg(cost_per_km_eur) AS avg_cost_per_km
  FROM fact GROUP BY lane_id, origin_city, dest_city
)
SELECT *, CAST(rank() OVER (ORDER BY margin_pct DESC NULLS LAST) AS BIGINT) AS margin_rank,
  CAST(ntile(10) OVER (ORDER BY margin_pct DESC NULLS LAST, lane_id, origin_city NULLS LAST, dest_city NULLS LAST) AS BIGINT) AS margin_decile,
  CASE WHEN ntile(10) OVER (ORDER BY margin_pct DESC NULLS LAST, lane_id, origin_city NULLS LAST, dest_city NULLS LAST) = 10 THEN 1 ELSE 0 END AS reprice_flag
FROM agg
"""

KPI_PANEL_SQL = REFINEMENT_CTES + """
, agg AS (
  SELECT carrier_id, count(*) AS n,
    sum(CAST(customer_revenue_eur AS DECIMAL(18, 6))) AS rev, sum(CAST(total_cost_eur AS DECIMAL(18, 6))) AS cost,
    sum(distance_km) AS km, sum(weight_kg) AS kg, count(*) FILTER (WHERE on_time_flag) AS on_time,
    avg(transit_hours) AS avg_transit
  FROM fact GROUP BY carrier_id
)
SELECT carrier_id, CAST(n AS BIGINT) AS shipments, CAST(rev AS DOUBLE) AS total_revenue_eur,
  CAST(cost AS DOUBLE) AS total_cost_eur, CAST(rev - cost AS DOUBLE) AS margin_eur,
  CAST(rev - cost AS DOUBLE) / NULLIF(CAST(rev AS DOUBLE), 0) AS margin_pct,
  CAST(km AS BIGINT) AS total_km,
  CAST(cost AS DOUBLE) / NULLIF(CAST(km AS DOUBLE), 0) AS cost_per_km_eur,
  CAST(rev - cost AS DOUBLE) / NULLIF(CAST(km AS DOUBLE), 0) AS margin_per_km_eur,
  CAST(on_time AS DOUBLE) / NULLIF(n, 0) AS otd_flag_pct,
  avg_transit AS avg_transit_hours,
  CAST(rev AS DOUBLE) / NULLIF(CAST(kg AS DOUBLE) / 1000, 0) AS revenue_per_tonne_eur
FROM agg
"""

# Scorecard of March 2026 stamped 2026-04-01 02:00 UTC. Ratios are rounded half away from zero
# on scaled integers (hundredths of euro and counts), so no floating-point step decides a tie.
CARRIER_SCORECARD_SQL = REFINEMENT_CTES + """
, names AS (SELECT DISTINCT carrier_id, carrier_name FROM landing_carriers),
m AS (
  SELECT f.carrier_id, count(*) AS n, sum(f.distance_km) AS km,
    sum(CAST(total_cost_eur AS DECIMAL(14, 2))) AS cost, sum(CAST(customer_revenue_eur AS DECIMAL(14, 2))) AS rev,
    sum(CAST(margin_eur AS DECIMAL(14, 2))) AS margin,
    count(*) FILTER (WHERE on_time_flag) AS on_time, count(on_time_flag) AS flagged
  FROM fact f
  WHERE pickup_ts >= TIMESTAMP '2026-03-01' AND pickup_ts < TIMESTAMP '2026-04-01'
  GROUP BY f.carrier_id
),
scaled AS (
  SELECT *, CAST(margin * 100 AS HUGEINT) AS m_c, CAST(rev * 100 AS HUGEINT) AS r_c, CAST(cost * 100 AS HUGEINT) AS c_c
  FROM m
)
SELECT '2026-03' AS year_month, s.carrier_id, names.carrier_name, CAST(n AS INTEGER) AS shipments,
  CAST(km AS BIGINT) AS total_km, CAST(cost AS DECIMAL(14, 2)) AS total_cost_eur,
  CAST(rev AS DECIMAL(14, 2)) AS total_revenue_eur, CAST(margin AS DECIMAL(14, 2)) AS margin_eur,
  CAST(CASE WHEN r_c <> 0 THEN sign(m_c) * sign(r_c) * ((abs(m_c) * 2000 + abs(r_c)) // (2 * abs(r_c))) END * 0.001
       AS DECIMAL(6, 3)) AS margin_pct,
  CAST(CASE WHEN km <> 0 THEN sign(c_c) * ((abs(c_c) * 20 + km) // (2 * km)) END * 0.001 AS DECIMAL(8, 3)) AS cost_per_km_eur,
  CAST(CASE WHEN flagged <> 0 THEN (on_time * 2000 + flagged) // (2 * flagged) END * 0.001 AS DECIMAL(6, 3)) AS otd_pct,
  TIMESTAMP '2026-04-01 02:00:00' AS snapshot_utc
FROM scaled s JOIN names ON s.carrier_id = names.carrier_id
"""

# On-time share against the lane standard plus six hours for every listed carrier.
KPI_OTD_SLA_SQL = REFINEMENT_CTES + """
, listed AS (SELECT DISTINCT carrier_id FROM carriers),
per AS (
  SELECT carrier_id, count(*) AS n,
    count(*) FILTER (WHERE coalesce(transit_hours, 0) <= coalesce(std_transit_hours, 0) + 6) AS on_time
  FROM fact GROUP BY carrier_id
)
SELECT l.carrier_id, CAST(coalesce(p.n, 0) AS BIGINT) AS shipments, CAST(p.on_time AS DOUBLE) / NULLIF(p.n, 0) AS otd_sla
FROM listed l LEFT JOIN per p ON l.carrier_id = p.carrier_id
"""

KPI_WEAK_LANES_SQL = REFINEMENT_CTES + """
, listed AS (SELECT DISTINCT lane_id FROM lanes),
per AS (
  SELECT lane_id, sum(CAST(customer_revenue_eur AS DECIMAL(18, 6))) - sum(CAST(total_cost_eur AS DECIMAL(18, 6))) AS m
  FROM fact GROUP BY lane_id
),
lane_margin AS (SELECT l.lane_id, coalesce(p.m, 0) AS m FROM listed l LEFT JOIN per p ON l.lane_id = p.lane_id),
tot AS (SELECT count(*) AS lanes, sum(m) AS total FROM lane_margin)
SELECT CAST(tot.lanes AS BIGINT) AS lanes, CAST(tot.total AS DOUBLE) / NULLIF(tot.lanes, 0) AS avg_lane_margin,
  CAST((SELECT count(*) FROM lane_margin WHERE 2 * m * tot.lanes < tot.total) AS BIGINT) AS weak_lanes
FROM tot
"""

LANE_VOLUMES_SQL = REFINEMENT_CTES + """
SELECT origin_city, dest_city, CAST(count(*) AS BIGINT) AS shipments FROM fact GROUP BY origin_city, dest_city
"""

STAR_SLICE_SQL = REFINEMENT_CTES + """
, rows AS (SELECT * FROM fact WHERE carrier_id IN (SELECT carrier_id FROM carrier_rows WHERE home_country = 'DE')),
agg AS (
  SELECT origin_city, CAST(year(pickup_ts) AS INTEGER) AS year, count(*) AS n,
    sum(CAST(customer_revenue_eur AS DECIMAL(18, 6))) AS rev, sum(CAST(total_cost_eur AS DECIMAL(18, 6))) AS cost
  FROM rows GROUP BY origin_city, year(pickup_ts)
)
SELECT origin_city, year, CAST(n AS BIGINT) AS shipments, CAST(rev AS DOUBLE) AS total_revenue_eur,
  CAST(cost AS DOUBLE) AS total_cost_eur, CAST(rev - cost AS DOUBLE) AS margin_eur,
  CAST(rev - cost AS DOUBLE) / NULLIF(CAST(rev AS DOUBLE), 0) AS margin_pct
FROM agg
"""

MONTHLY_TREND_SQL = REFINEMENT_CTES + """
SELECT CAST(year(pickup_ts) AS INTEGER) AS year, CAST(month(pickup_ts) AS INTEGER) AS month_num,
  strftime(min(pickup_ts), '%b') AS month, CAST(count(*) AS BIGINT) AS shipments,
  sum(customer_revenue_eur) AS revenue,
  (sum(customer_revenue_eur) - sum(total_cost_eur)) / NULLIF(sum(customer_revenue_eur), 0) AS margin_pct,
  CAST(count(*) FILTER (WHERE coalesce(transit_hours, 0) <= coalesce(std_transit_hours, 0) + 6) AS DOUBLE) / count(*) AS otd_sla,
  sum(total_cost_eur) / NULLIF(sum(distance_km), 0) AS cost_per_km_eur
FROM fact WHERE pickup_ts IS NOT NULL
GROUP BY year(pickup_ts), month(pickup_ts)
"""

# Month-to-date over the default calendar, 2025-01-01 to 2027-06-30.
TIME_MTD_SQL = REFINEMENT_CTES + """
, days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-01-01', DATE '2027-07-01', INTERVAL 1 DAY) t(d)),
daily AS (
  SELECT CAST(pickup_ts AS DATE) AS date, count(*) AS n, sum(customer_revenue_eur) AS rev, sum(total_cost_eur) AS cost
  FROM fact WHERE pickup_ts IS NOT NULL GROUP BY 1
),
acc AS (
  SELECT days.date,
    (SELECT sum(n) FROM daily WHERE daily.date BETWEEN date_trunc('month', days.date) AND days.date) AS n,
    (SELECT sum(rev) FROM daily WHERE daily.date BETWEEN date_trunc('month', days.date) AND days.date) AS rev,
    (SELECT sum(cost) FROM daily WHERE daily.date BETWEEN date_trunc('month', days.date) AND days.date) AS cost
  FROM days
)
SELECT date, CAST(n AS BIGINT) AS shipments_mtd, rev AS revenue_mtd, (rev - cost) / NULLIF(rev, 0) AS margin_pct_mtd FROM acc
"""

TIME_PRIOR_YEAR_SQL = REFINEMENT_CTES + """
, months AS (SELECT DISTINCT strftime(CAST(d AS DATE), '%Y-%m') AS year_month,
                    strftime(CAST(d AS DATE) - INTERVAL 12 MONTH, '%Y-%m') AS prior
             FROM range(DATE '2025-01-01', DATE '2027-07-01', INTERVAL 1 MONTH) t(d)),
monthly AS (
  SELECT strftime(pickup_ts, '%Y-%m') AS m, count(*) AS n, sum(customer_revenue_eur) AS rev, sum(total_cost_eur) AS cost
  FROM fact WHERE pickup_ts IS NOT NULL GROUP BY 1
)
SELECT months.year_month, CAST(c.n AS BIGINT) AS shipments, c.rev AS revenue, (c.rev - c.cost) / NULLIF(c.rev, 0) AS margin_pct,
  CAST(p.n AS BIGINT) AS py_shipments, p.rev AS py_revenue, (p.rev - p.cost) / NULLIF(p.rev, 0) AS py_margin_pct
FROM months LEFT JOIN monthly c ON c.m = months.year_month LEFT JOIN monthly p ON p.m = months.prior
"""

MARGIN_DECOMPOSITION_SQL = REFINEMENT_CTES + """
SELECT CAST(3 - (grouping(origin_city) + grouping(dest_city) + grouping(carrier_id)) AS INTEGER) AS level,
  origin_city, dest_city, carrier_id, sum(customer_revenue_eur) AS revenue,
  sum(customer_revenue_eur) - sum(total_cost_eur) AS margin_eur
FROM fact GROUP BY ROLLUP (origin_city, dest_city, carrier_id)
"""

TOP_LANES_SQL = REFINEMENT_CTES + """
, names AS (
  SELECT lane_id, arg_min(origin_city, origin_city) AS origin_city FROM lanes GROUP BY lane_id
),
first_rows AS (
  SELECT l.lane_id, l.origin_city, min(l.dest_city) AS dest_city
  FROM lanes l JOIN names n ON l.lane_id = n.lane_id AND l.origin_city IS NOT DISTINCT FROM n.origin_city
  GROUP BY l.lane_id, l.origin_city
),
counts AS (SELECT lane_id, count(*) AS n FROM deduped GROUP BY lane_id)
SELECT CAST(row_number() OVER (ORDER BY coalesce(c.n, 0) DESC, f.lane_id) AS INTEGER) AS position,
  f.lane_id, f.origin_city, f.dest_city, CAST(coalesce(c.n, 0) AS BIGINT) AS shipments
FROM first_rows f LEFT JOIN counts c ON f.lane_id = c.lane_id
ORDER BY position LIMIT 20
"""

# Telemetry: typed pings from the hub capture.
PINGS_CTES = r"""
WITH parsed AS (
  SELECT seq, body FROM ping_messages
  WHERE json_valid(body) AND trim(body) LIKE '{%}'
),
pings AS (
  SELECT seq,
    json_extract_string(body, '$.truck_id') AS truck_id,
    json_extract_string(body, '$.carrier_id') AS carrier_id,
    json_extract_string(body, '$.shipment_id') AS shipment_id,
    timezone('UTC', CAST(json_extract_string(body, '$.ts') AS TIMESTAMPTZ)) AS ts,
    CAST(json_extract(body, '$.lat') AS DOUBLE) AS lat,
    CAST(json_extract(body, '$.lon') AS DOUBLE) AS lon,
    CAST(json_extract(body, '$.speed_kph') AS DOUBLE) AS speed_kph,
    CAST(json_extract(body, '$.temp_c') AS DOUBLE) AS temp_c,
    CAST(json_extract(body, '$.fuel_pct') AS DOUBLE) AS fuel_pct,
    json_extract_string(body, '$.event_type') AS event_type
  FROM parsed
),
alerts AS (
  SELECT seq, truck_id, carrier_id, shipment_id, ts,
    CASE WHEN temp_c > 8.0 THEN 'reefer_temp_excursion' ELSE event_type END AS alert_type,
    CASE WHEN temp_c > 8.0 THEN 'temp' ELSE 'speed' END AS detail_kind,
    CASE WHEN temp_c > 10.0 THEN 'critical' ELSE 'warning' END AS severity,
    temp_c, speed_kph
  FROM pings
  WHERE temp_c > 8.0 OR event_type IN ('harsh_brake', 'route_deviation')
)
"""

LATEST_POSITION_SQL = PINGS_CTES + """
SELECT truck_id, ts, lat, lon, speed_kph, fuel_pct, temp_c FROM (
  SELECT *, row_number() OVER (PARTITION BY truck_id ORDER BY ts DESC, lat DESC NULLS LAST, lon DESC NULLS LAST,
    speed_kph DESC NULLS LAST, fuel_pct DESC NULLS LAST, temp_c DESC NULLS LAST) AS rn
  FROM pings WHERE truck_id IS NOT NULL AND ts IS NOT NULL
) WHERE rn = 1
"""

SPEED_VS_BRAKING_SQL = PINGS_CTES + """
SELECT truck_id, avg(speed_kph) AS avg_speed_kph, CAST(count(*) FILTER (WHERE event_type = 'harsh_brake') AS BIGINT) AS harsh_brakes
FROM pings WHERE ts > TIMESTAMP '2026-06-29 23:00:00' GROUP BY truck_id
"""

ALERT_RATE_SQL = PINGS_CTES + """
SELECT carrier_id, time_bucket(INTERVAL 5 MINUTE, ts) AS bin_start, CAST(count(*) AS BIGINT) AS alerts
FROM alerts WHERE ts > TIMESTAMP '2026-06-29 23:00:00' GROUP BY 1, 2
"""

ACTIVE_EXCURSIONS_SQL = PINGS_CTES + """
SELECT carrier_id, CAST(count(*) AS BIGINT) AS excursions, max(temp_c) AS max_temp_c
FROM alerts WHERE alert_type = 'reefer_temp_excursion' AND ts > TIMESTAMP '2026-06-29 23:45:00' GROUP BY carrier_id
"""

# Measures by each of four attributes, all in one result.
ANALYZE_BY_SQL = REFINEMENT_CTES + """
, named AS (
  SELECT f.*, n.carrier_name FROM fact f LEFT JOIN (SELECT carrier_id, min(carrier_name) AS carrier_name FROM landing_carriers GROUP BY 1) n
    ON f.carrier_id = n.carrier_id
),
pairs AS (
  SELECT 'carrier_name' AS dimension, carrier_name AS value, * EXCLUDE (carrier_name) FROM named
  UNION ALL SELECT 'origin_city', origin_city, * EXCLUDE (carrier_name) FROM named
  UNION ALL SELECT 'dest_city', dest_city, * EXCLUDE (carrier_name) FROM named
  UNION ALL SELECT 'service_type', service_type, * EXCLUDE (carrier_name) FROM named
)
SELECT dimension, value, CAST(count(*) AS BIGINT) AS shipments, sum(customer_revenue_eur) AS total_revenue_eur,
  (sum(customer_revenue_eur) - sum(total_cost_eur)) / NULLIF(sum(customer_revenue_eur), 0) AS margin_pct,
  sum(total_cost_eur) / NULLIF(sum(distance_km), 0) AS cost_per_km_eur
FROM pairs GROUP BY dimension, value
"""

# Headline band for March 2026 against March 2025.
NETWORK_KPI_BAND_SQL = REFINEMENT_CTES + """
, m AS (
  SELECT strftime(pickup_ts, '%Y-%m') AS ym, sum(customer_revenue_eur) AS rev, sum(total_cost_eur) AS cost,
    sum(distance_km) AS km, count(*) AS n,
    count(*) FILTER (WHERE coalesce(transit_hours, 0) <= coalesce(std_transit_hours, 0) + 6) AS on_time
  FROM fact WHERE strftime(pickup_ts, '%Y-%m') IN ('2026-03', '2025-03') GROUP BY 1
),
v AS (
  SELECT
    (SELECT rev FROM m WHERE ym = '2026-03') AS rev, (SELECT rev FROM m WHERE ym = '2025-03') AS py_rev,
    (SELECT (rev - cost) / NULLIF(rev, 0) FROM m WHERE ym = '2026-03') AS mp,
    (SELECT (rev - cost) / NULLIF(rev, 0) FROM m WHERE ym = '2025-03') AS py_mp,
    (SELECT CAST(on_time AS DOUBLE) / n FROM m WHERE ym = '2026-03') AS otd,
    (SELECT CAST(on_time AS DOUBLE) / n FROM m WHERE ym = '2025-03') AS py_otd,
    (SELECT cost / NULLIF(km, 0) FROM m WHERE ym = '2026-03') AS cpk,
    (SELECT cost / NULLIF(km, 0) FROM m WHERE ym = '2025-03') AS py_cpk
)
SELECT '2026-03' AS year_month,
  rev AS revenue, (coalesce(rev, 0) - py_rev) / NULLIF(py_rev, 0) AS revenue_yoy,
  mp AS margin_pct, (coalesce(mp, 0) - py_mp) / NULLIF(py_mp, 0) AS margin_pct_yoy,
  otd AS otd_sla, (coalesce(otd, 0) - py_otd) / NULLIF(py_otd, 0) AS otd_sla_yoy,
  cpk AS cost_per_km_eur, (coalesce(cpk, 0) - py_cpk) / NULLIF(py_cpk, 0) AS cost_per_km_eur_yoy
FROM v
"""

QUARANTINE_TREND_SQL = REFINEMENT_CTES + """
SELECT CAST(pickup_ts AS DATE) AS day, quarantine_reason, CAST(count(*) AS BIGINT) AS rejected
FROM tagged WHERE quarantine_reason IS NOT NULL GROUP BY 1, 2
"""

_FACT_COLUMNS = """shipment_id, date_key, lane_id, carrier_id, service_type, pickup_ts, delivery_ts, transit_hours,
  weight_kg, distance_km, total_cost_eur, customer_revenue_eur, margin_eur, cost_per_km_eur, on_time_flag"""

ACCESS_REGION_SQL = REFINEMENT_CTES + f"""
SELECT {_FACT_COLUMNS} FROM fact
WHERE lane_id IN (SELECT lane_id FROM lanes
                  WHERE origin_city IN ('Havenmond', 'Brakel Oost', 'Veldhaven', 'Zwartewaal', 'Lindeberg'))
"""

ACCESS_USER_BRIDGE_SQL = REFINEMENT_CTES + f"""
, cities AS (
  SELECT lower(trim(origin_city)) AS city FROM region_grants
  WHERE lower(trim(upn)) = lower(trim('planner012@ops.example.invalid'))
)
SELECT {_FACT_COLUMNS} FROM fact
WHERE lane_id IN (SELECT lane_id FROM lanes WHERE lower(trim(origin_city)) IN (SELECT city FROM cities))
"""

# Alerts: a temperature excursion wins; numbers print in their shortest form with a fraction digit.
EXTRACT_ALERTS_SQL = PINGS_CTES + """
SELECT seq, truck_id, carrier_id, shipment_id, ts, alert_type,
  CASE WHEN detail_kind = 'temp' THEN 'temp=' || coalesce(CAST(temp_c AS VARCHAR), '') || 'C'
       ELSE 'speed=' || coalesce(CAST(speed_kph AS VARCHAR), '') || 'kph' END AS detail,
  severity
FROM alerts
"""

CRITICAL_ALERT_FEED_SQL = PINGS_CTES + """
SELECT seq, truck_id, carrier_id, shipment_id, ts, 'temp=' || CAST(temp_c AS VARCHAR) || 'C' AS detail
FROM alerts WHERE severity = 'critical'
"""

_SHIPMENT_COLUMNS = """shipment_id, lane_id, carrier_id, service_type, pickup_ts, delivery_ts, weight_kg, linehaul_cost_eur,
  fuel_surcharge_pct, customer_revenue_eur, on_time_flag, status, landing_date, transit_hours"""

CONFORM_SHIPMENTS_SQL = REFINEMENT_CTES + f"SELECT {_SHIPMENT_COLUMNS} FROM typed_hours"

DEDUPE_BY_KEY_SQL = REFINEMENT_CTES + "SELECT * FROM deduped"

DEDUPE_ROWS_SQL = "SELECT DISTINCT * FROM landing_shipments"

LOAD_DATE_SLICE_SQL = REFINEMENT_CTES + f"""
SELECT {_SHIPMENT_COLUMNS} FROM typed_hours
WHERE landing_date = DATE '2026-03-16' AND CAST(pickup_ts AS DATE) = DATE '2026-03-16'
"""

HIGH_WATER_FILTER_SQL = REFINEMENT_CTES + f"""
SELECT {_SHIPMENT_COLUMNS} FROM typed_hours
WHERE pickup_ts > (SELECT CAST(watermark_value AS TIMESTAMP) FROM ingestion_control WHERE table_name = 'shipments')
"""

_NUM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _int(c: str) -> str:
    t = _NUM.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _dbl(c: str) -> str:
    t = _NUM.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END"


CONFORM_CARRIERS_SQL = f"""
SELECT carrier_id, carrier_name, home_country, {_int('fleet_size')} AS fleet_size,
  {_dbl('safety_rating')} AS safety_rating, {_dbl('contracted_rate_per_km_eur')} AS contracted_rate_per_km_eur
FROM (SELECT DISTINCT * FROM landing_carriers)
"""

CONFORM_LANES_SQL = f"""
SELECT lane_id, origin_city, dest_city, {_int('distance_km')} AS distance_km, {_dbl('std_transit_hours')} AS std_transit_hours
FROM (SELECT DISTINCT * FROM landing_lanes)
"""

CONFORM_FUEL_SQL = f"""
SELECT purchase_id, carrier_id,
  CASE WHEN regexp_full_match({_NUM.format(c='purchase_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN TRY_CAST({_NUM.format(c='purchase_date')} AS DATE) END AS purchase_date,
  {_int('litres')} AS litres, {_dbl('price_per_litre_eur')} AS price_per_litre_eur, country
FROM (SELECT DISTINCT * FROM landing_fuel)
"""

LANE_PROFITABILITY_SQL = REPRICE_LANES_SQL.replace(
    """SELECT *, CAST(rank() OVER (ORDER BY margin_pct DESC NULLS LAST) AS BIGINT) AS margin_rank,""",
    """SELECT *, NULL AS margin_rank,""",
).split("SELECT *, NULL AS margin_rank,")[0] + "SELECT * FROM agg"

LANE_MARGIN_RANK_SQL = LANE_PROFITABILITY_SQL.replace(
    "SELECT * FROM agg",
    "SELECT lane_id, margin_pct, CAST(rank() OVER (ORDER BY margin_pct DESC NULLS LAST) AS BIGINT) AS margin_rank FROM agg",
)

LANE_REPRICE_DECILES_SQL = LANE_PROFITABILITY_SQL.replace(
    "SELECT * FROM agg",
    """SELECT lane_id, margin_pct, d AS margin_decile, CASE WHEN d = 10 THEN 1 ELSE 0 END AS reprice_flag FROM (
  SELECT *, CAST(ntile(10) OVER (ORDER BY margin_pct DESC NULLS LAST, lane_id, origin_city NULLS LAST, dest_city NULLS LAST) AS BIGINT) AS d
  FROM agg)""",
)

TIME_YTD_SQL = TIME_MTD_SQL.replace("date_trunc('month', days.date)", "date_trunc('year', days.date)").replace(
    "SELECT date, CAST(n AS BIGINT) AS shipments_mtd, rev AS revenue_mtd, (rev - cost) / NULLIF(rev, 0) AS margin_pct_mtd FROM acc",
    "SELECT date, CAST(n AS BIGINT) AS shipments_ytd, rev AS revenue_ytd, (rev - cost) / NULLIF(rev, 0) AS margin_pct_ytd FROM acc",
)

TIME_YOY_SQL = "WITH py AS (" + TIME_PRIOR_YEAR_SQL.replace("\nWITH ", "\nWITH ", 1) + """)
SELECT year_month,
  (coalesce(CAST(shipments AS DOUBLE), 0) - py_shipments) / NULLIF(py_shipments, 0) AS shipments_yoy,
  (coalesce(revenue, 0) - py_revenue) / NULLIF(py_revenue, 0) AS revenue_yoy,
  (coalesce(margin_pct, 0) - py_margin_pct) / NULLIF(py_margin_pct, 0) AS margin_pct_yoy
FROM py
"""

ACCESS_CARRIER_SQL = REFINEMENT_CTES + f"""
SELECT {_FACT_COLUMNS} FROM fact WHERE carrier_id = 'CAR001' AND carrier_id IN (SELECT carrier_id FROM landing_carriers)
"""

SHIPMENT_DRILLTHROUGH_SQL = REFINEMENT_CTES + """
SELECT f.shipment_id, n.carrier_name, f.origin_city, f.dest_city, f.pickup_ts, f.delivery_ts, f.service_type, f.weight_kg,
  f.total_cost_eur, f.customer_revenue_eur, f.margin_eur, f.on_time_flag
FROM fact f LEFT JOIN (SELECT carrier_id, min(carrier_name) AS carrier_name FROM landing_carriers GROUP BY 1) n ON f.carrier_id = n.carrier_id
WHERE f.carrier_id = 'CAR007' AND f.pickup_ts >= TIMESTAMP '2026-03-01' AND f.pickup_ts < TIMESTAMP '2026-04-01'
"""

KPI_CARRIERS_BELOW_SLA_SQL = "WITH k AS (" + KPI_OTD_SLA_SQL + """)
SELECT CAST(count(*) AS BIGINT) AS carriers, CAST(count(*) FILTER (WHERE coalesce(otd_sla, 0) < 0.85) AS BIGINT) AS carriers_below_sla
FROM k
"""

# Daily gate of 2026-03-16: seven checks over the accepted rows picked up that day.
QUALITY_GATE_SQL = REFINEMENT_CTES + """
, scope AS (SELECT * FROM accepted WHERE CAST(pickup_ts AS DATE) = DATE '2026-03-16'),
q AS (SELECT count(*) AS q FROM tagged WHERE quarantine_reason IS NOT NULL AND CAST(pickup_ts AS DATE) = DATE '2026-03-16'),
checks AS (
  SELECT 'daily_volume_in_band' AS check_name, count(*) AS observed, count(*) BETWEEN 500 AND 10000 AS passed FROM scope
  UNION ALL SELECT 'no_null_keys', count(*) FILTER (WHERE shipment_id IS NULL OR carrier_id IS NULL), NULL FROM scope
  UNION ALL SELECT 'shipment_id_unique', (SELECT count(*) FROM (SELECT shipment_id FROM scope WHERE shipment_id IS NOT NULL
                                                                 GROUP BY 1 HAVING count(*) > 1)), NULL
  UNION ALL SELECT 'no_nonpositive_measures', count(*) FILTER (WHERE weight_kg <= 0 OR linehaul_cost_eur <= 0), NULL FROM scope
  UNION ALL SELECT 'delivery_after_pickup', count(*) FILTER (WHERE delivery_ts <= pickup_ts), NULL FROM scope
  UNION ALL SELECT 'carrier_fk_integrity', count(*) FILTER (WHERE carrier_id IS NULL OR carrier_id NOT IN (SELECT carrier_id FROM known)), NULL FROM scope
  UNION ALL SELECT 'quarantine_rate_below_1pct', (SELECT q FROM q),
    (SELECT q FROM q) * 100 <= greatest((SELECT count(*) FROM scope), 1)
),
judged AS (SELECT check_name, CAST(observed AS BIGINT) AS observed, coalesce(passed, observed = 0) AS passed FROM checks)
SELECT DATE '2026-03-16' AS load_date, check_name, observed, passed, bool_and(passed) OVER () AS gate_passed FROM judged
"""

LANE_NETWORK_SQL = """
WITH pairs AS (
  SELECT a.city AS origin_city, b.city AS dest_city,
    2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
                    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) * 1.28 AS road
  FROM city_points a JOIN city_points b ON a.city <> b.city
)
SELECT printf('LN%04d', row_number() OVER (ORDER BY origin_city, dest_city)) AS lane_id, origin_city, dest_city,
  CAST(round(road) AS INTEGER) AS distance_km
FROM pairs WHERE road >= 60
"""

# Scorecards of every month from 2025-01 to 2026-06 and the margin-share decile within a month.
SCORECARD_MATRIX_SQL = REFINEMENT_CTES + """
, names AS (SELECT DISTINCT carrier_id, carrier_name FROM landing_carriers),
m AS (
  SELECT strftime(pickup_ts, '%Y-%m') AS year_month, carrier_id,
    sum(CAST(customer_revenue_eur AS DECIMAL(14, 2))) AS rev, sum(CAST(margin_eur AS DECIMAL(14, 2))) AS margin,
    count(*) FILTER (WHERE on_time_flag) AS on_time, count(on_time_flag) AS flagged
  FROM fact WHERE pickup_ts >= TIMESTAMP '2025-01-01' AND pickup_ts < TIMESTAMP '2026-07-01'
  GROUP BY 1, 2
),
cards AS (
  SELECT m.year_month, m.carrier_id, names.carrier_name,
    CAST(CASE WHEN CAST(rev * 100 AS HUGEINT) <> 0 THEN sign(CAST(margin * 100 AS HUGEINT)) * sign(CAST(rev * 100 AS HUGEINT))
         * ((abs(CAST(margin * 100 AS HUGEINT)) * 2000 + abs(CAST(rev * 100 AS HUGEINT))) // (2 * abs(CAST(rev * 100 AS HUGEINT))))
         END * 0.001 AS DECIMAL(6, 3)) AS margin_pct,
    CAST(CASE WHEN flagged <> 0 THEN (on_time * 2000 + flagged) // (2 * flagged) END * 0.001 AS DECIMAL(6, 3)) AS otd_pct
  FROM m JOIN names ON m.carrier_id = names.carrier_id
)
SELECT year_month, carrier_id, carrier_name, otd_pct,
  CAST(ntile(10) OVER (PARTITION BY year_month ORDER BY margin_pct DESC NULLS LAST, carrier_id, carrier_name NULLS LAST) AS BIGINT)
    AS margin_decile
FROM cards
"""

_MONTHS_2025_2027 = """(SELECT DISTINCT strftime(CAST(d AS DATE), '%Y-%m') AS year_month,
                    strftime(CAST(d AS DATE) - INTERVAL 12 MONTH, '%Y-%m') AS prior
             FROM range(DATE '2025-01-01', DATE '2027-07-01', INTERVAL 1 MONTH) t(d))"""

REGIONAL_OTD_YOY_SQL = REFINEMENT_CTES + f"""
, region AS (
  SELECT * FROM fact WHERE lane_id IN (SELECT lane_id FROM lanes
    WHERE origin_city IN ('Havenmond', 'Brakel Oost', 'Veldhaven', 'Zwartewaal', 'Lindeberg'))
),
monthly AS (
  SELECT strftime(pickup_ts, '%Y-%m') AS m,
    CAST(count(*) FILTER (WHERE coalesce(transit_hours, 0) <= coalesce(std_transit_hours, 0) + 6) AS DOUBLE) / count(*) AS otd
  FROM region WHERE pickup_ts IS NOT NULL GROUP BY 1
)
SELECT months.year_month, c.otd AS otd_sla, p.otd AS py_otd_sla,
  (coalesce(c.otd, 0) - p.otd) / NULLIF(p.otd, 0) AS otd_sla_yoy
FROM {_MONTHS_2025_2027} months LEFT JOIN monthly c ON c.m = months.year_month LEFT JOIN monthly p ON p.m = months.prior
"""

CARRIER_PORTAL_TREND_SQL = REFINEMENT_CTES + """
SELECT CAST(year(pickup_ts) AS INTEGER) AS year, CAST(month(pickup_ts) AS INTEGER) AS month_num,
  CAST(count(*) AS BIGINT) AS shipments, sum(customer_revenue_eur) AS revenue,
  CAST(count(*) FILTER (WHERE coalesce(transit_hours, 0) <= coalesce(std_transit_hours, 0) + 6) AS DOUBLE) / count(*) AS otd_sla,
  avg(transit_hours) AS avg_transit_hours
FROM fact
WHERE carrier_id = 'CAR001' AND carrier_id IN (SELECT carrier_id FROM landing_carriers) AND pickup_ts IS NOT NULL
GROUP BY 1, 2
"""

METRIC_SELECTOR_SQL = "WITH otd AS (" + KPI_OTD_SLA_SQL + "), panel AS (" + KPI_PANEL_SQL + """)
SELECT c.carrier_id, m.metric,
  CASE m.metric WHEN 'margin_pct' THEN p.margin_pct WHEN 'otd_sla' THEN o.otd_sla ELSE p.cost_per_km_eur END AS value
FROM (SELECT DISTINCT carrier_id FROM landing_carriers) c
CROSS JOIN (VALUES ('margin_pct'), ('otd_sla'), ('cost_per_km_eur')) m(metric)
LEFT JOIN panel p ON p.carrier_id = c.carrier_id LEFT JOIN otd o ON o.carrier_id = c.carrier_id
"""

ACCESS_HIDE_MARGIN_SQL = REFINEMENT_CTES + """
SELECT shipment_id, date_key, lane_id, carrier_id, service_type, pickup_ts, delivery_ts, transit_hours, weight_kg,
  distance_km, customer_revenue_eur, on_time_flag
FROM fact WHERE carrier_id = 'CAR001' AND carrier_id IN (SELECT carrier_id FROM landing_carriers)
"""

LANE_MARGIN_VS_VOLUME_SQL = "WITH r AS (" + REPRICE_LANES_SQL + """)
SELECT lane_id, origin_city, dest_city, shipments, margin_pct, reprice_flag FROM r
"""


def _one_check(name: str) -> str:
    return "WITH g AS (" + QUALITY_GATE_SQL + f") SELECT check_name, observed, passed FROM g WHERE check_name = '{name}'"


DQ_DAILY_VOLUME_SQL = _one_check("daily_volume_in_band")
DQ_NULL_KEYS_SQL = _one_check("no_null_keys")
DQ_UNIQUE_KEY_SQL = _one_check("shipment_id_unique")
DQ_POSITIVE_MEASURES_SQL = _one_check("no_nonpositive_measures")
DQ_TIME_ORDER_SQL = _one_check("delivery_after_pickup")
DQ_FOREIGN_KEY_SQL = _one_check("carrier_fk_integrity")
DQ_QUARANTINE_RATE_SQL = _one_check("quarantine_rate_below_1pct")

DQ_TOTAL_VOLUME_SQL = REFINEMENT_CTES + """
SELECT 'total_volume_in_band' AS check_name, CAST(count(*) AS BIGINT) AS observed, count(*) BETWEEN 800000 AND 1200000 AS passed
FROM accepted
"""

# Daily gate rows for every load date of March 2026 and how many days each check passed.
DQ_HISTORY_SQL = REFINEMENT_CTES + """
, days AS (SELECT CAST(d AS DATE) AS load_date FROM range(DATE '2026-03-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d)),
acc AS (SELECT *, CAST(pickup_ts AS DATE) AS day FROM accepted),
per AS (
  SELECT days.load_date,
    (SELECT count(*) FROM acc WHERE day = days.load_date) AS n,
    (SELECT count(*) FROM acc WHERE day = days.load_date AND (shipment_id IS NULL OR carrier_id IS NULL)) AS null_keys,
    (SELECT count(*) FROM (SELECT shipment_id FROM acc WHERE day = days.load_date AND shipment_id IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1)) AS dups,
    (SELECT count(*) FROM acc WHERE day = days.load_date AND (weight_kg <= 0 OR linehaul_cost_eur <= 0)) AS nonpos,
    (SELECT count(*) FROM acc WHERE day = days.load_date AND delivery_ts <= pickup_ts) AS order_bad,
    (SELECT count(*) FROM acc WHERE day = days.load_date
       AND (carrier_id IS NULL OR carrier_id NOT IN (SELECT carrier_id FROM known))) AS orphans,
    (SELECT count(*) FROM tagged WHERE quarantine_reason IS NOT NULL AND CAST(pickup_ts AS DATE) = days.load_date) AS q
  FROM days
),
rows AS (
  SELECT load_date, 'daily_volume_in_band' AS check_name, n AS observed, n BETWEEN 500 AND 10000 AS passed FROM per
  UNION ALL SELECT load_date, 'no_null_keys', null_keys, null_keys = 0 FROM per
  UNION ALL SELECT load_date, 'shipment_id_unique', dups, dups = 0 FROM per
  UNION ALL SELECT load_date, 'no_nonpositive_measures', nonpos, nonpos = 0 FROM per
  UNION ALL SELECT load_date, 'delivery_after_pickup', order_bad, order_bad = 0 FROM per
  UNION ALL SELECT load_date, 'carrier_fk_integrity', orphans, orphans = 0 FROM per
  UNION ALL SELECT load_date, 'quarantine_rate_below_1pct', q, q * 100 <= greatest(n, 1) FROM per
)
SELECT load_date, check_name, CAST(observed AS BIGINT) AS observed, passed,
  CAST(count(*) FILTER (WHERE passed) OVER (PARTITION BY check_name) AS BIGINT) AS days_passed
FROM rows
"""

# Control rows after the 2026-03-16 load: the shipments mark moves to the newest accepted pickup
# of the day when that is later than the stored mark.
HIGH_WATER_ADVANCE_SQL = REFINEMENT_CTES + """
, newest AS (SELECT max(pickup_ts) AS m FROM accepted WHERE CAST(pickup_ts AS DATE) = DATE '2026-03-16')
SELECT table_name, source_folder, source_format, load_type, watermark_column,
  CASE WHEN table_name = 'shipments' AND load_type = 'incremental' AND (SELECT m FROM newest) IS NOT NULL
        AND (watermark_value IS NULL OR (SELECT m FROM newest) > CAST(watermark_value AS TIMESTAMP))
       THEN strftime((SELECT m FROM newest), '%Y-%m-%dT%H:%M:%S') ELSE watermark_value END AS watermark_value,
  is_active, priority, notebook_name
FROM ingestion_control
"""

PARSE_PINGS_SQL = PINGS_CTES + "SELECT * FROM pings"

ALERT_BURST_WINDOWS_SQL = PINGS_CTES + """
, minutes AS (SELECT carrier_id, time_bucket(INTERVAL 1 MINUTE, ts) AS m FROM alerts WHERE ts IS NOT NULL),
windows AS (SELECT carrier_id, m - k * INTERVAL 1 MINUTE AS window_start FROM minutes, range(10) r(k))
SELECT carrier_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, CAST(count(*) AS BIGINT) AS alerts
FROM windows GROUP BY 1, 2 HAVING count(*) > 5
"""

ALERT_BURST_TRAILING_SQL = PINGS_CTES + """
SELECT seq, carrier_id, ts, trailing_alerts FROM (
  SELECT seq, carrier_id, ts, CAST(count(*) OVER (PARTITION BY carrier_id ORDER BY epoch_us(ts)
    RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_alerts
  FROM alerts WHERE carrier_id IS NOT NULL AND ts IS NOT NULL
) WHERE trailing_alerts > 5
"""

# Job outputs that equal a plain statement over the landed tables.
LANDING_SCAN_FULL_SQL = "SELECT * EXCLUDE (landing_date), CAST(landing_date AS DATE) AS landing_date FROM landing_shipments"

LANDING_SCAN_DAY_SQL = LANDING_SCAN_FULL_SQL + " WHERE landing_date = '2026-03-16'"

BRONZE_APPEND_SQL = (
    "SELECT * FROM (" + LANDING_SCAN_FULL_SQL + " WHERE landing_date IN ('2026-03-14', '2026-03-15', '2026-03-16')"
    " UNION ALL " + LANDING_SCAN_FULL_SQL + " WHERE landing_date = '2026-03-16')"
)

LANDING_SCAN_FORMAT_SQL = "SELECT * FROM landing_fuel"

LANDING_EXPORT_BY_DAY_SQL = REFINEMENT_CTES + """
SELECT shipment_id, CAST(pickup_ts AS DATE) AS folder_date FROM deduped WHERE pickup_ts IS NOT NULL
"""


def _scorecard_of(month: str, first: str, end: str, snapshot: str) -> str:
    return (
        CARRIER_SCORECARD_SQL.replace("'2026-03' AS year_month", f"'{month}' AS year_month")
        .replace("TIMESTAMP '2026-03-01'", f"TIMESTAMP '{first}'")
        .replace("TIMESTAMP '2026-04-01' GROUP", f"TIMESTAMP '{end}' GROUP")
        .replace("pickup_ts < TIMESTAMP '2026-04-01'", f"pickup_ts < TIMESTAMP '{end}'")
        .replace("TIMESTAMP '2026-04-01 02:00:00' AS snapshot_utc", f"TIMESTAMP '{snapshot}' AS snapshot_utc")
    )


SCORECARD_MONTH_SNAPSHOT_SQL = _scorecard_of("2026-03", "2026-03-01", "2026-04-01", "2026-03-17 02:00:00")

SNAPSHOT_REPLACE_SQL = " UNION ALL ".join(
    "SELECT * FROM (" + _scorecard_of(m, a, b, s) + ")"
    for m, a, b, s in (
        ("2026-01", "2026-01-01", "2026-02-01", "2026-04-01 02:00:00"),
        ("2026-02", "2026-02-01", "2026-03-01", "2026-04-02 02:00:00"),
        ("2026-03", "2026-03-01", "2026-04-01", "2026-04-01 02:00:00"),
    )
)

# Silver after merging the batch built from landing rows on or after 2026-03-16 into the silver
# built from the rows before it.
UPSERT_BY_KEY_SQL = (
    "WITH t AS (" + SILVER_SHIPMENTS_SQL.replace("FROM landing_shipments", "FROM landing_shipments WHERE landing_date < '2026-03-16'")
    + "), s AS (" + SILVER_SHIPMENTS_SQL.replace("FROM landing_shipments", "FROM landing_shipments WHERE landing_date >= '2026-03-16'")
    + ") SELECT * FROM t WHERE shipment_id NOT IN (SELECT shipment_id FROM s) UNION ALL SELECT * FROM s"
)


def _day_batch(day: str) -> str:
    """Accepted rows of one load day: the day's landing rows picked up that day, deduplicated and
    split by the quarantine rules on their own."""
    sql = SILVER_SHIPMENTS_SQL.replace("FROM landing_shipments", f"FROM landing_shipments WHERE landing_date = '{day}'")
    return sql.replace("  FROM typed\n)", f"  FROM typed WHERE CAST(pickup_ts AS DATE) = DATE '{day}'\n)")


SHIPMENTS_INCREMENTAL_SQL = _day_batch("2026-03-16")

BACKFILL_RERUN_SQL = (
    "WITH d16 AS (" + _day_batch("2026-03-16") + "), d10 AS (" + _day_batch("2026-03-10") + ")"
    " SELECT * FROM d16 UNION ALL SELECT * FROM d10 WHERE shipment_id NOT IN (SELECT shipment_id FROM d16)"
)

# Month by month against every listed lane and carrier, idle ones included.
EXCEPTIONS_BY_MONTH_SQL = REFINEMENT_CTES + """
, f AS (SELECT *, strftime(pickup_ts, '%Y-%m') AS year_month FROM fact WHERE pickup_ts IS NOT NULL),
months AS (SELECT DISTINCT year_month FROM f),
lane_months AS (
  SELECT m.year_month, l.lane_id,
    coalesce(sum(CAST(f.customer_revenue_eur AS DECIMAL(18, 6))), 0) - coalesce(sum(CAST(f.total_cost_eur AS DECIMAL(18, 6))), 0) AS margin
  FROM months m CROSS JOIN (SELECT DISTINCT lane_id FROM lanes) l LEFT JOIN f ON f.year_month = m.year_month AND f.lane_id = l.lane_id
  GROUP BY ALL
),
averages AS (SELECT year_month, sum(margin) AS total, count(*) AS lanes FROM lane_months GROUP BY year_month),
weak AS (
  SELECT year_month, CAST(total AS DOUBLE) / lanes AS avg_lane_margin, count(*) FILTER (WHERE 2 * margin * lanes < total) AS weak_lanes
  FROM lane_months JOIN averages USING (year_month) GROUP BY year_month, total, lanes
),
late AS (
  SELECT m.year_month, c.carrier_id,
    avg(CASE WHEN coalesce(transit_hours, 0) <= coalesce(std_transit_hours, 0) + 6 THEN 1.0 ELSE 0.0 END) FILTER (WHERE f.shipment_id IS NOT NULL) AS otd
  FROM months m CROSS JOIN known c LEFT JOIN f ON f.year_month = m.year_month AND f.carrier_id = c.carrier_id GROUP BY ALL
)
SELECT year_month, avg_lane_margin, weak_lanes, count(*) FILTER (WHERE coalesce(otd, 0) < 0.85) AS carriers_below_sla
FROM weak JOIN late USING (year_month) GROUP BY ALL
"""

FUEL_RECOVERY_SQL = REFINEMENT_CTES + r"""
, fuel AS (
  SELECT carrier_id, strftime(TRY_CAST(trim(purchase_date) AS DATE), '%Y-%m') AS year_month,
    TRY_CAST(trim(litres) AS INTEGER) * TRY_CAST(trim(price_per_litre_eur) AS DECIMAL(18, 6)) AS spend
  FROM (SELECT DISTINCT * FROM landing_fuel)
),
spent AS (SELECT carrier_id, year_month, sum(spend) AS spend, count(*) - count(spend) AS unpriced FROM fuel WHERE year_month IS NOT NULL GROUP BY ALL),
paid AS (
  SELECT carrier_id, strftime(pickup_ts, '%Y-%m') AS year_month, sum(linehaul_cost_eur * fuel_surcharge_pct) AS surcharge
  FROM accepted WHERE status = 'Delivered' AND pickup_ts IS NOT NULL GROUP BY ALL
)
SELECT coalesce(s.carrier_id, p.carrier_id) AS carrier_id, coalesce(s.year_month, p.year_month) AS year_month,
  coalesce(surcharge, 0) AS surcharge_eur, coalesce(CAST(spend AS DOUBLE), 0) AS fuel_spend_eur, coalesce(unpriced, 0) AS unpriced_purchases,
  coalesce(surcharge, 0) / nullif(coalesce(CAST(spend AS DOUBLE), 0), 0) AS coverage
FROM spent s FULL JOIN paid p ON s.carrier_id IS NOT DISTINCT FROM p.carrier_id AND s.year_month = p.year_month
"""

COLD_CHAIN_CLAIMS_SQL = REFINEMENT_CTES + ", pings AS (" + PARSE_PINGS_SQL + """),
readings AS (
  SELECT shipment_id, truck_id, ts, max(temp_c) AS temp_c FROM pings
  WHERE shipment_id IS NOT NULL AND truck_id IS NOT NULL AND ts IS NOT NULL AND temp_c IS NOT NULL GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_id, truck_id ORDER BY ts)
    - row_number() OVER (PARTITION BY shipment_id, truck_id, temp_c > 8.0 ORDER BY ts) AS spell
  FROM readings
),
spells AS (
  SELECT shipment_id, truck_id, epoch(max(ts)) - epoch(min(ts)) AS seconds, max(temp_c) AS temp_c
  FROM numbered WHERE temp_c > 8.0 GROUP BY shipment_id, truck_id, spell
)
SELECT s.shipment_id, truck_id, count(*) AS spells, sum(seconds) AS seconds_above, max(seconds) AS longest_spell_s,
  max(temp_c) AS max_temp_c, max(temp_c) > 10.0 AS critical, any_value(a.customer_revenue_eur) AS customer_revenue_eur
FROM spells s LEFT JOIN accepted a ON a.shipment_id = s.shipment_id GROUP BY s.shipment_id, truck_id
"""

LOAD_RECONCILIATION_SQL = REFINEMENT_CTES + """
, landed AS (SELECT CAST(landing_date AS DATE) AS landing_date, n FROM (SELECT *, count(*) AS n FROM landing_shipments GROUP BY ALL)),
survivors AS (
  SELECT landing_date, CASE WHEN quarantine_reason IS NOT NULL THEN quarantine_reason
    WHEN status IS DISTINCT FROM 'Delivered' THEN 'not_delivered'
    WHEN lane_id IS NULL OR lane_id NOT IN (SELECT lane_id FROM lanes WHERE lane_id IS NOT NULL) THEN 'unknown_lane' ELSE 'in_gold' END AS outcome
  FROM tagged
),
outcomes AS (
  SELECT landing_date, outcome, count(*) AS n FROM survivors GROUP BY ALL
  UNION ALL SELECT landing_date, 'repeat', sum(n - 1) FROM landed GROUP BY ALL
  UNION ALL SELECT landing_date, 'superseded', sum(n)
  FROM (SELECT landing_date, 1 AS n FROM landed UNION ALL SELECT landing_date, -1 FROM survivors) GROUP BY ALL
)
SELECT landing_date, outcome, CAST(n AS BIGINT) AS landed_rows FROM outcomes WHERE n > 0
"""

# Every group, month and period on its own.
TIME_CALC_BY_CARRIER_SQL = REFINEMENT_CTES + """
, f AS (SELECT *, date_trunc('month', pickup_ts)::DATE AS m FROM fact WHERE pickup_ts IS NOT NULL),
grid AS (
  SELECT carrier_id, unnest(generate_series(DATE '2025-01-01', DATE '2027-06-01', INTERVAL 1 MONTH))::DATE AS m
  FROM (SELECT DISTINCT carrier_id FROM f)
),
periods AS (
  SELECT carrier_id, m, 'value' AS role, m AS lo, m AS hi FROM grid
  UNION ALL SELECT carrier_id, m, 'ytd', date_trunc('year', m)::DATE, m FROM grid
  UNION ALL SELECT carrier_id, m, 'py', (m - INTERVAL 12 MONTH)::DATE, (m - INTERVAL 12 MONTH)::DATE FROM grid
),
sums AS (
  SELECT p.carrier_id, p.m, role, count(f.shipment_id) AS n, CAST(sum(CAST(customer_revenue_eur AS DECIMAL(18, 6))) AS DOUBLE) AS rev,
    CAST(sum(CAST(total_cost_eur AS DECIMAL(18, 6))) AS DOUBLE) AS cost, CAST(sum(distance_km) AS DOUBLE) AS km, avg(transit_hours) AS hours,
    count(*) FILTER (WHERE f.shipment_id IS NOT NULL AND coalesce(transit_hours, 0) <= coalesce(std_transit_hours, 0) + 6) AS on_time
  FROM periods p LEFT JOIN f ON f.carrier_id IS NOT DISTINCT FROM p.carrier_id AND f.m BETWEEN lo AND hi GROUP BY p.carrier_id, p.m, role
),
long AS (
  SELECT carrier_id, m, role, unnest(['shipments', 'total_revenue_eur', 'total_cost_eur', 'margin_eur', 'margin_pct', 'total_km',
      'cost_per_km_eur', 'avg_transit_hours', 'otd_sla']) AS measure,
    unnest([n, rev, cost, rev - cost, (rev - cost) / nullif(rev, 0), km, cost / nullif(km, 0), hours, on_time / nullif(n, 0)]) AS v, n
  FROM sums
),
wide AS (
  SELECT carrier_id, strftime(m, '%Y-%m') AS year_month, measure, max(v) FILTER (WHERE role = 'value' AND n > 0) AS value,
    max(v) FILTER (WHERE role = 'ytd' AND n > 0) AS value_ytd, max(v) FILTER (WHERE role = 'py' AND n > 0) AS value_py
  FROM long GROUP BY ALL
)
SELECT *, (coalesce(value, 0) - value_py) / nullif(value_py, 0) AS yoy FROM wide
"""

# Silver of February merged with what was picked up after the mark and landed by the load date.
_BY_THEN = "FROM landing_shipments WHERE landing_date <= '{day}'"
_EARLIER_SQL = REFINEMENT_CTES.replace("FROM landing_shipments", _BY_THEN.format(day="2026-02-28")) + "SELECT * FROM accepted"
_MISSED_SQL = REFINEMENT_CTES.replace("FROM landing_shipments", _BY_THEN.format(day="2026-03-16")).replace(
    "FROM typed_hours\n", """FROM typed_hours WHERE pickup_ts >
    (SELECT CAST(watermark_value AS TIMESTAMP) FROM ingestion_control WHERE table_name = 'shipments')\n""") + "SELECT * FROM accepted"
CATCH_UP_LOAD_SQL = f"""
WITH earlier AS ({_EARLIER_SQL}), missed AS ({_MISSED_SQL})
SELECT * FROM missed UNION ALL SELECT * FROM earlier WHERE shipment_id NOT IN (SELECT shipment_id FROM missed)
"""

ONBOARD_SOURCE_SQL = "SELECT seq, enqueued_at, hub_partition, body FROM ping_messages WHERE CAST(timezone('UTC', enqueued_at) AS DATE) = DATE '2026-06-29'"
