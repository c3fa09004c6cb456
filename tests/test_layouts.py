"""Shipment files whose columns change from one file to the next."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from haulstar import schemas
from haulstar.plans import load
from haulstar.sources import landing, tables

FIELDS = schemas.SHIPMENT_FILE_COLUMNS
DAY = dt.date(2026, 3, 16)


def row(shipment: str) -> dict[str, str]:
    return dict(zip(FIELDS, (shipment, "L1", "A", "FTL", "2026-03-16 08:00:00", "2026-03-16 12:00:00", "900", "100.0", "0.1", "200.0", "True", "Delivered")))


def write(root: Path, day: str, name: str, header: list[str], *rows: dict[str, str]) -> None:
    folder = root / "landing/shipments" / day
    folder.mkdir(parents=True, exist_ok=True)
    lines = [",".join(header)] + [",".join(r.get(c.strip('"').lower(), "") for c in header) for r in rows]
    (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")


def mixed_files(root: Path) -> None:
    write(root, "2026/03/15", "old.csv", list(FIELDS), row("S1"))
    write(root, "2026/03/16", "new one.csv", [*FIELDS[::-1], "dock_code"], row("S2") | {"dock_code": "D1"})
    write(root, "2026/03/16", "capitals.csv", [f'"{c.upper()}"' for c in FIELDS], row("S3"))
    write(root, "2026/03/16", "short.csv", [c for c in FIELDS if c != "service_type"], row("S4"))
    write(root, "2026/03/16", "own_day.csv", [*FIELDS, "landing_date", "", "status"], row("S5") | {"landing_date": "x"})
    (root / "landing/shipments/2026/03/16/empty.csv").touch()


def test_values_follow_the_header_of_their_file(spark, tmp_path):
    mixed_files(tmp_path)
    rows = {r.shipment_id: r.asDict() for r in landing.landing_scan_full(spark, f"{tmp_path}/landing/shipments").collect()}
    assert rows.keys() == {"S1", "S2", "S3", "S4", "S5"}
    for shipment, got in rows.items():
        want = row(shipment) | ({"service_type": None} if shipment == "S4" else {})
        assert {c: got[c] for c in FIELDS} == want
        assert got["landing_date"] == (DAY if shipment != "S1" else dt.date(2026, 3, 15))
        assert got["dock_code"] == ("D1" if shipment == "S2" else None)
    assert (rows["S5"]["landing_date_12"], rows["S5"]["column_13"], rows["S5"]["status_14"]) == ("x", None, "Delivered")


def test_bronze_keeps_new_columns_of_daily_and_full_loads(spark, tmp_path):
    mixed_files(tmp_path)
    lake = load.Lake(str(tmp_path))
    tables.replace_table(spark.createDataFrame([("A", "Carrier A", "NL", 3, 4.0, 1.0)], schemas.CARRIERS), lake.silver("carriers"))
    for day in (dt.date(2026, 3, 15), DAY):
        load.load_shipments(spark, lake, day)
    daily = {(r.shipment_id, r.dock_code) for r in load.bronze_shipments(spark, lake).collect()}
    load.load_shipments(spark, lake, DAY, full=True)
    full = {(r.shipment_id, r.dock_code) for r in load.bronze_shipments(spark, lake).collect()}
    assert daily == full == {("S1", None), ("S2", "D1"), ("S3", None), ("S4", None), ("S5", None)}
    assert {r.shipment_id for r in load.silver_shipments(spark, lake).where("weight_kg = 900 and status = 'Delivered'").collect()} == {"S1", "S2", "S3", "S4", "S5"}


def test_folder_without_rows(spark, tmp_path):
    (tmp_path / "2026/03/16").mkdir(parents=True)
    (tmp_path / "2026/03/16/empty.csv").touch()
    assert landing.landing_scan_full(spark, str(tmp_path)).columns == schemas.BRONZE_SHIPMENTS.fieldNames()
    assert landing.landing_scan_day(spark, str(tmp_path), DAY).count() == 0
