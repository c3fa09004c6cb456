"""Reference SQL (DuckDB dialect) of the shipment history, the next loads and the places of margins, over the landed tables."""

from __future__ import annotations

from haulstar.plans.reference_sql import REFINEMENT_CTES

_DETAILS = ("lane_id", "carrier_id", "service_type", "pickup_ts", "delivery_ts", "weight_kg", "linehaul_cost_eur",
            "fuel_surcharge_pct", "customer_revenue_eur", "on_time_flag", "status")

SHIPMENT_HISTORY_SQL = REFINEMENT_CTES + f"""
, daily AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_id, landing_date ORDER BY rn) AS place FROM ranked WHERE landing_date IS NOT NULL
),
versions AS (SELECT *, row_number() OVER w AS version, lead(landing_date) OVER w AS valid_to FROM daily WHERE place = 1
  WINDOW w AS (PARTITION BY shipment_id ORDER BY landing_date))
SELECT v.shipment_id, v.landing_date AS valid_from, v.valid_to, CAST(v.version AS INTEGER) AS version,
  CASE WHEN v.version = 1 THEN [] ELSE list_filter([{", ".join(f"CASE WHEN v.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _DETAILS)}],
    lambda x: x IS NOT NULL) END AS changed, {", ".join(f"v.{c}" for c in _DETAILS)}
FROM versions v LEFT JOIN versions b ON b.shipment_id = v.shipment_id AND b.version = v.version - 1
"""

BACKHAUL_MATCHES_SQL = REFINEMENT_CTES + """
, legs AS (
  SELECT DISTINCT shipment_id, dest_city, carrier_id, delivery_ts FROM fact
  WHERE carrier_id IS NOT NULL AND delivery_ts IS NOT NULL AND dest_city IS NOT NULL
)
SELECT l.shipment_id, l.dest_city, l.carrier_id, l.delivery_ts, arg_min(n.shipment_id, (n.pickup_ts, n.shipment_id)) AS next_shipment_id,
  (epoch_us(min(n.pickup_ts)) - epoch_us(l.delivery_ts)) / 3600000000 AS wait_hours
FROM legs l LEFT JOIN fact n ON n.carrier_id = l.carrier_id AND n.origin_city = l.dest_city AND n.shipment_id <> l.shipment_id
  AND n.pickup_ts >= l.delivery_ts AND n.pickup_ts < l.delivery_ts + INTERVAL 24 HOUR
GROUP BY l.shipment_id, l.dest_city, l.carrier_id, l.delivery_ts
"""

MARGIN_PLACES_SQL = REFINEMENT_CTES + """
SELECT shipment_id, lane_id, carrier_id, margin_eur, CASE WHEN margin_eur IS NOT NULL THEN rank() OVER w END AS margin_place,
  CASE WHEN margin_eur IS NOT NULL THEN CAST((rank() OVER w - 1) * 100 // count(margin_eur) OVER () + 1 AS INTEGER) END AS percentile
FROM fact WINDOW w AS (ORDER BY margin_eur NULLS LAST)
"""
