"""Structured Streaming jobs that update tables incrementally as files arrive."""

from mortgage_risk.streaming.monitors import (
    stream_arrears_spells,
    stream_collateral_history,
    stream_delivery_match,
    stream_tape_positions,
)

__all__ = [
    "stream_arrears_spells",
    "stream_collateral_history",
    "stream_delivery_match",
    "stream_tape_positions",
]
