"""Small synthetic tables with nulls, NaN, duplicates, inconsistent spellings and skewed keys."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from tests.support import NEW_YEAR

NAN, INF = math.nan, math.inf
SKUS = [f"S{number:02}" for number in range(60)] + [
    "",
    "s01",
    "S01 ",
    "Ś",
    "\U0001f527",
    "Ｓ",
]
VENDORS = ["acme", "Acme ", "Ácme", "", 'O\'Neil, "Ltd"', "Zenith"]
CATEGORIES = [None, "", "Valves", "valves ", 'a,"b"\r\n\\c']


class _EdgeCaseRowFactory:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def time(self):
        return NEW_YEAR + timedelta(hours=6 * self.random.randrange(400))

    def hot(self, hot_value, other_values):
        return (
            hot_value
            if self.random.random() < 0.4
            else self.random.choice(other_values)
        )

    def spoil(self, value, *edge_values):
        return (
            self.random.choice([None, *edge_values])
            if self.random.random() < 0.04
            else value
        )

    def resent(self, rows):
        rows = rows + self.random.sample(rows, len(rows) // 10) + rows[:1] * 30
        self.random.shuffle(rows)
        return rows

    def sku(self, sku_id):
        choice = self.random.choice
        return {
            "sku_id": sku_id,
            "category": self.hot("Belts", CATEGORIES),
            "annual_demand_units": self.spoil(choice([0, 1, 360, 1000, 7777]), -12),
            "unit_cost_inr": self.spoil(choice([250, 250, 91, 150_000]), 0, -1),
            "ordering_cost_inr": self.spoil(choice([0, 450, 900])),
            "holding_rate_pct": self.spoil(choice([18, 25]), 0),
            "lead_time_days": self.spoil(choice([0, 4, 9, 37]), -1),
            "daily_demand_std": self.spoil(choice([0.0, 0.9, 5.5]), -1.0, NAN, INF),
            "service_level_target": self.spoil(
                choice([0.02, 0.5, 0.9, 0.9993]), 0.0, 1.0, 95.0, NAN
            ),
        }

    def demand(self):
        rows = []
        weeks_by_series = {
            "S00": 170,
            "S01": 140,
            "s01": 110,
            "S02": 80,
            "S03": 20,
            "": 1,
        }
        for series_id, n_weeks in weeks_by_series.items():
            for week in range(1, n_weeks + 1):
                mean_demand = 40 + week / 5 + 25 * math.sin(week * math.pi / 26)
                n_loads = (
                    3
                    if series_id == "S00"
                    else self.random.choice([0] + [1] * 60 + [2] * 3)
                )
                rows += [
                    {
                        "series_id": series_id,
                        "week_no": week,
                        "week_start": self.spoil(
                            date(2022, 7, 4) + timedelta(weeks=week - 1)
                        ),
                        "demand_cartons": self.spoil(
                            round(self.random.gauss(mean_demand, 3)), 0, -7
                        ),
                        "promo_flag": self.spoil(int(self.random.random() < 0.1)),
                        "festival_flag": self.spoil(int(week % 52 > 47)),
                        "loaded_at": NEW_YEAR + timedelta(days=week + 70 * load),
                    }
                    for load in range(n_loads)
                ]
        nulled_row_key = {"series_id": "blanked", "week_no": 3}
        reloaded_at = NEW_YEAR + timedelta(days=300)
        return self.resent(
            [
                *rows,
                {**nulled_row_key, "demand_cartons": 5},
                {**nulled_row_key, "loaded_at": reloaded_at},
            ]
        )

    def shipment(self, number):
        distance = self.random.randrange(50, 2500)
        congestion = self.random.uniform(1, 10)
        weather = self.hot("Dry", ["Fog", "fog", "", "Rain, heavy"])
        is_delayed = (
            self.random.gauss(distance / 700 + congestion / 3 + (weather == "Fog"), 0.8)
            > 4.3
        )
        return {
            "shipment_id": f"T{number:04}",
            "distance_km": self.spoil(distance, 0, -1, 2000),
            "congestion_index": self.spoil(congestion, NAN, INF),
            "weather": self.spoil(weather),
            "truck_age_yrs": self.spoil(self.random.randrange(15)),
            "border_toll_halts": self.spoil(self.random.randrange(4)),
            "load_tonnes": self.spoil(0.1, -INF),
            "carrier": (
                "Unlabelled"
                if number % 50 == 0
                else self.spoil(self.hot("North", VENDORS))
            ),
            "festival_window": self.spoil(number % 2),
            "delayed": None if number % 50 == 0 else self.spoil(int(is_delayed), 2, -1),
            "dispatched_at": self.time(),
        }

    def route(self, vehicle_types):
        return {
            "distance_km": self.random.randrange(50, 2500),
            "weight_tonnes": self.spoil(self.random.uniform(2, 28)),
            "fuel_index": self.spoil(self.random.uniform(85, 115), NAN, INF),
            "toll_plazas": self.spoil(self.random.randrange(12)),
            "vehicle_type": self.spoil(self.hot("16T", vehicle_types)),
            "region": self.spoil(
                self.random.choice(["", "East", "Río `Seco`", "west."])
            ),
            "monsoon_flag": self.spoil(self.random.randrange(2)),
        }

    def invoice(self, number):
        route = self.route(["10T", "16t", "24T "])
        cost = (
            9000 + 26 * route["distance_km"] + 2500 * (route["vehicle_type"] != "10T")
        )
        cost = self.spoil(round(self.random.gauss(cost, 900)), None, None, 0)
        return {
            "shipment_id": f"F{number}",
            **route,
            "total_cost_inr": cost,
            "invoiced_at": self.time(),
        }

    def inspection(self, number):
        week = self.hot(60, range(-3, 105))
        return {
            "inspection_id": number,
            "vendor": self.spoil(self.hot("Acme", VENDORS)),
            "week": self.spoil(week),
            "sample_size": self.spoil(self.random.choice([80, 100, 400]), 0, -1),
            "defects": self.spoil(
                self.random.randrange(12) + 18 * (week > 55), -1, 9999
            ),
            "recorded_at": self.time(),
        }

    def inspections(self):
        zero_defect_rows = [
            {
                "inspection_id": 900 + i,
                "vendor": vendor,
                "week": 1,
                "sample_size": 9,
                "defects": 0,
            }
            for i, vendor in enumerate(["Flawless B", "Flawless A"])
        ]
        return self.resent(
            [self.inspection(number) for number in range(500)] + zero_defect_rows
        )

    def lead_times(self):
        vendor_lead_times = [
            (
                self.hot("Acme", [*VENDORS[1:], None]),
                self.spoil(self.random.uniform(3, 8), -2.0, NAN, INF, 5.0),
            )
            for _ in range(300)
        ]
        vendor_lead_times += [("Once", 7.0), ("Zero", 0.0), *[("Steady", 5.1)] * 9]
        return self.resent(
            [
                dict(
                    shipment_ref=f"G{i}",
                    vendor=vendor,
                    lead_time_days=value,
                    received_at=self.time(),
                )
                for i, (vendor, value) in enumerate(vendor_lead_times)
            ]
        )

    def basket_lines(self):
        baskets = {"whole catalogue": SKUS * 8, "nothing": [None]}
        for number in range(9):
            baskets[f"dealer {number}"] = self.random.sample(SKUS, 33 + number // 2)
        for number in range(260):
            start = self.hot(0, range(0, 40))
            extras = self.random.sample([*SKUS, None], self.random.randrange(2))
            baskets[f"R{number}"] = (
                SKUS[start : start + self.random.randrange(1, 4)] + extras
            )
        return self.resent(
            [
                {"txn_id": txn_id, "item": item, "scanned_at": self.time()}
                for txn_id, items in baskets.items()
                for item in items
            ]
        )

    def profile(self, sku_id):
        velocity_tier = self.random.randrange(3)
        return {
            "sku_id": sku_id,
            "weekly_picks": self.spoil(100 * velocity_tier + self.random.randrange(9)),
            "unit_value_inr": self.spoil(
                900 * velocity_tier + self.random.randrange(90)
            ),
            "demand_cv": self.spoil(0.1, NAN),
            "lead_time_days": self.spoil(20 - 5 * velocity_tier),
        }


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table except the workbooks."""
    factory = _EdgeCaseRowFactory(seed)
    changes = [
        {
            **factory.sku(factory.hot("S05", [*SKUS[::3], "new"])),
            "change_id": number,
            "changed_at": NEW_YEAR + timedelta(days=factory.random.randrange(9)),
            "retired": number % 4 == 0,
        }
        for number in range(80)
    ]
    cycles = [
        {
            "cycle_id": number,
            "sku_id": factory.spoil(factory.hot("S00", SKUS[1::2]), "unknown"),
            "lead_time_demand": factory.spoil(factory.random.randrange(81), -40),
            "closed_at": factory.time(),
        }
        for number in range(250)
    ]
    lanes = [
        {
            "lane": f"L{number}",
            **factory.route(["16t", "24T ", "40T"]),
            "requested_at": factory.time(),
        }
        for number in range(60)
    ]
    return {
        "demand": factory.demand(),
        "skus": [factory.sku(sku_id) for sku_id in SKUS],
        "sku_changes": factory.resent(changes),
        "stock_cycles": factory.resent(cycles),
        "shipments": factory.resent(
            [factory.shipment(number) for number in range(500)]
        ),
        "inspections": factory.inspections(),
        "lead_times": factory.lead_times(),
        "freight": factory.resent([factory.invoice(number) for number in range(400)]),
        "lanes": lanes,
        "sku_profile": [factory.profile(sku_id) for sku_id in [*SKUS[10:], "unknown"]],
        "basket_lines": factory.basket_lines(),
    }
