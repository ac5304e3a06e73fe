"""Streaming inference with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockwright.models.linear import LinearModel
from stockwright.operators.copies import deduplicate_by_id
from stockwright.operators.freight import quote_lanes
from stockwright.streaming.job import StreamJob, build_append_job


def build_delay_scoring_job(
    shipments: DataFrame, model_path: str, folder: str
) -> StreamJob:
    """Build a job that predicts delay probabilities, deduplicated by shipment ID.

    The probability is null if a shipment cannot be scored.
    """
    model = LinearModel.load(shipments.sparkSession, model_path)
    scores = model.predict(shipments, "delay_risk").select("shipment_id", "delay_risk")
    return build_append_job(deduplicate_by_id(scores, "shipment_id"), folder)


def build_quote_job(lanes: DataFrame, model_path: str, folder: str) -> StreamJob:
    """Build a job that writes a freight quote for each request, or the reason it has none."""
    quotes = quote_lanes(
        lanes, LinearModel.load(lanes.sparkSession, model_path)
    ).selectExpr(
        "lane", "date(requested_at) AS request_date", "status", "OLS_quote_inr"
    )
    return build_append_job(quotes, folder)
