"""Column-level helpers: message identity, generated keys, JSON and text parsing."""

from streamloom.functions.keys import key_fallback, msg_id, row_identity, surrogate_key
from streamloom.functions.parsing import (
    parse_clock_text,
    parse_clock_timestamp,
    parse_date,
    parse_decimal_text,
    parse_local_timestamp,
    parse_measures,
)
from streamloom.functions.json import (
    envelope_decode,
    json_decode,
    json_decode_nested,
    json_encode,
    parse_status,
    reject_reason,
    struct_flatten,
    to_messages,
)

__all__ = [
    "envelope_decode",
    "json_decode",
    "json_decode_nested",
    "json_encode",
    "key_fallback",
    "msg_id",
    "parse_clock_text",
    "parse_clock_timestamp",
    "parse_date",
    "parse_decimal_text",
    "parse_local_timestamp",
    "parse_measures",
    "parse_status",
    "reject_reason",
    "row_identity",
    "struct_flatten",
    "surrogate_key",
    "to_messages",
]
