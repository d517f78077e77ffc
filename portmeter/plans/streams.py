"""Streaming jobs run to completion over the landed feeds of a folder (``availableNow``)."""
from portmeter.streaming.health import stream_poll_health
from portmeter.streaming.runs import stream_run_assembly

__all__ = [
     "stream_run_assembly", "stream_poll_health",
]
