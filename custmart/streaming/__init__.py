"""Structured Streaming versions of the purchase span and the monthly payment totals."""

from custmart.streaming.month_payments import run_month_payments_stream, start_month_payments_stream
from custmart.streaming.purchase_span import run_purchase_span_stream, start_purchase_span_stream

__all__ = ["run_month_payments_stream", "run_purchase_span_stream",
           "start_month_payments_stream", "start_purchase_span_stream"]
