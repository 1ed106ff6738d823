"""Column expressions shared by batch and streaming jobs."""

from clickpulse.functions.codec import decode_value, encode_key, encode_value, is_json_object
from clickpulse.functions.labels import legend_label, share_label, type_label
from clickpulse.functions.times import (
    ISO_FORMAT,
    format_iso,
    parse_event_time,
    parse_iso,
)

__all__ = [
    "ISO_FORMAT",
    "decode_value",
    "encode_key",
    "encode_value",
    "format_iso",
    "is_json_object",
    "legend_label",
    "parse_event_time",
    "parse_iso",
    "share_label",
    "type_label",
]
