"""Test the empirical coverage of freight quote intervals on unseen invoices."""

from dataclasses import replace

import numpy as np
import pytest

from stockwright.operators import freight
from stockwright.plans.freight import compute_forest_quote_intervals
from stockwright.sources.schemas import COST_FACTORS
from stockwright.sources.tables import read_input
from tests.support import collect_by_key, write_inputs

SCHEMA = "kind string, id long, error double"


def test_quote_intervals_cover_90_percent_of_unseen_invoices(
    spark, medium_inputs, tmp_path
):
    history_df = freight.clean_invoices(read_input(spark, medium_inputs, "freight"))
    invoices = [row.asDict() for row in history_df.orderBy("shipment_id").collect()]
    train_rows = invoices[::2]
    test_by_id = {row["shipment_id"]: row for row in invoices[1::2]}
    lanes = [
        {"lane": name} | {c: row[c] for c in COST_FACTORS}
        for name, row in test_by_id.items()
    ]
    input_dir = write_inputs(tmp_path, freight=train_rows, lanes=lanes)

    settings = replace(freight.FOREST, trees=2, max_depth=5)
    quotes = collect_by_key(
        compute_forest_quote_intervals(spark, input_dir, settings), "lane"
    )
    assert quotes.keys() == test_by_id.keys()
    for row in quotes.values():
        assert (row.low_inr is None) == (
            row.quote_inr is None or row.held_out_rows < 19
        )
    intervals = [row for row in quotes.values() if row.low_inr is not None]
    covered = [
        row.low_inr <= test_by_id[row.lane][freight.COST_COLUMN] <= row.high_inr
        for row in intervals
    ]
    assert len(intervals) > 0.95 * len(test_by_id) and 0.87 < np.mean(covered) < 0.95
