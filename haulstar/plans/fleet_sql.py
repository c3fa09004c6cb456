"""Reference SQL (DuckDB dialect) of the fleet queries, written over the landed tables as plain statements."""

from __future__ import annotations

from haulstar.plans.reference_sql import EXTRACT_ALERTS_SQL, PINGS_CTES, REFINEMENT_CTES, SHIPMENT_FACT_SQL

ARRIVALS_CTES = PINGS_CTES + """
, arrivals AS (SELECT seq, epoch_us(enqueued_at) AS arrived FROM ping_messages)
"""

TRAILING_BURSTS_SQL = ARRIVALS_CTES + """
SELECT seq, carrier_id, ts, trailing_alerts FROM (
  SELECT seq, carrier_id, ts, CAST(count(*) OVER (PARTITION BY carrier_id ORDER BY epoch_us(ts)
    RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_alerts
  FROM alerts JOIN arrivals USING (seq) WHERE carrier_id IS NOT NULL AND arrived <= epoch_us(ts) + 7200000000
) WHERE trailing_alerts > 5
"""

HOURLY_ALERTS_SQL = ARRIVALS_CTES + """
SELECT carrier_id, date_trunc('hour', ts) AS hour_start,
  count(*) FILTER (arrived <= epoch_us(date_trunc('hour', ts)) + 4200000000) AS alerts_reported,
  count(*) FILTER (arrived > epoch_us(date_trunc('hour', ts)) + 4200000000) AS alerts_late
FROM alerts JOIN arrivals USING (seq) WHERE ts IS NOT NULL GROUP BY 1, 2
"""

TRUCK_TRIPS_SQL = ARRIVALS_CTES + """
, readings AS (
  SELECT truck_id, ts, max({'lat': lat, 'lon': lon}) AS p FROM pings JOIN arrivals USING (seq)
  WHERE truck_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND arrived <= epoch_us(ts) + 7200000000 GROUP BY 1, 2
),
steps AS (
  SELECT truck_id, ts, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) > 300000000, true) AS begins,
    12742 * asin(sqrt(sin(radians(p.lat - lag(p.lat) OVER w) / 2) ** 2
      + cos(radians(p.lat)) * cos(radians(lag(p.lat) OVER w)) * sin(radians(p.lon - lag(p.lon) OVER w) / 2) ** 2)) AS km
  FROM readings WINDOW w AS (PARTITION BY truck_id ORDER BY ts)
),
numbered AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY truck_id ORDER BY ts) AS trip FROM steps),
trips AS (
  SELECT truck_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS readings,
    coalesce(sum(km) FILTER (NOT begins), 0.0) AS km
  FROM numbered GROUP BY truck_id, trip
)
SELECT *, (epoch_us(lead(started_at) OVER (PARTITION BY truck_id ORDER BY started_at)) - epoch_us(ended_at)) / 60e6 AS stop_minutes
FROM trips
"""

UNCLEARED_EXCURSIONS_SQL = ARRIVALS_CTES + """
, readings AS (
  SELECT truck_id, epoch_us(ts) AS us, ts, max(temp_c) AS temp_c FROM pings JOIN arrivals USING (seq)
  WHERE truck_id IS NOT NULL AND temp_c IS NOT NULL AND arrived <= epoch_us(ts) + 7200000000 GROUP BY 1, 2, 3
),
starts AS (
  SELECT * FROM (SELECT *, lag(temp_c) OVER (PARTITION BY truck_id ORDER BY us) AS before FROM readings)
  WHERE temp_c > 8.0 AND coalesce(before, 0.0) <= 8.0
)
SELECT s.truck_id, s.ts AS excursion_ts, s.temp_c, count(r.us) = 0 AS silent
FROM starts s LEFT JOIN readings r ON r.truck_id = s.truck_id AND r.us > s.us AND r.us <= s.us + 900000000
GROUP BY 1, 2, 3 HAVING coalesce(min(r.temp_c), 99.0) > 8.0
"""

DELIVERY_POSITIONS_SQL = PINGS_CTES + """
, positions AS (
  SELECT c.confirmation_id, max({'ts': p.ts, 'lat': p.lat, 'lon': p.lon}) AS p
  FROM delivery_confirmations c JOIN pings p ON p.truck_id = c.truck_id AND epoch_us(p.ts) <= epoch_us(c.confirmed_at)
  WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL GROUP BY 1
)
SELECT confirmation_id, truck_id, confirmed_at, p.ts AS ping_ts,
  12742 * asin(sqrt(sin(radians(p.lat - site_lat) / 2) ** 2
    + cos(radians(p.lat)) * cos(radians(site_lat)) * sin(radians(p.lon - site_lon) / 2) ** 2)) AS distance_km, distance_km > 5 AS far
FROM delivery_confirmations LEFT JOIN positions USING (confirmation_id)
"""

SHIPMENTS_UNDER_ALERT_SQL = REFINEMENT_CTES + ", alerts AS (" + EXTRACT_ALERTS_SQL + """),
different AS (SELECT DISTINCT * EXCLUDE (seq) FROM alerts)
SELECT s.shipment_id, s.carrier_id, count(*) AS alerts, count(*) FILTER (severity = 'critical') AS critical_alerts,
  min(a.ts) AS first_alert_ts, any_value(s.customer_revenue_eur) AS customer_revenue_eur
FROM accepted s JOIN different a ON a.carrier_id = s.carrier_id AND a.ts BETWEEN s.pickup_ts AND s.delivery_ts
WHERE s.status = 'Delivered' GROUP BY 1, 2
"""

WORST_LANES_BY_CARRIER_SQL = "WITH f AS (" + SHIPMENT_FACT_SQL + """),
lanes AS (
  SELECT carrier_id, lane_id, count(*) AS shipments, sum(CAST(margin_eur AS DECIMAL(18, 2))) AS m,
    sum(CAST(customer_revenue_eur AS DECIMAL(18, 2))) AS r
  FROM f WHERE carrier_id IS NOT NULL GROUP BY 1, 2
),
shares AS (  -- half away from zero in whole numbers, as the engine divides in floating point
  SELECT *, CASE WHEN r <> 0 THEN sign(m) * sign(r) * ((CAST(abs(m) * 100 AS HUGEINT) * 20000 + CAST(abs(r) * 100 AS HUGEINT))
    // (2 * CAST(abs(r) * 100 AS HUGEINT))) / 10000 END AS margin_pct FROM lanes
)
SELECT carrier_id, CAST(position AS INT) AS position, lane_id, shipments, CAST(m AS DOUBLE) AS margin_eur, margin_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY carrier_id ORDER BY margin_pct NULLS LAST, lane_id) AS position FROM shares)
WHERE position <= 5
"""
