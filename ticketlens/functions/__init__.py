"""Column expressions: parsing, calendar parts, labels and seeded hashes.

Every function returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation with no Python in the hot path.
"""

from ticketlens.functions.hashing import hash_fraction, seeded_hash
from ticketlens.functions.labels import (
    change_failed_broad,
    change_failed_strict,
    high_priority,
    rfc_generated,
    routing_class,
)
from ticketlens.functions.text import normalize_urgency, null_tokens_to_null, parse_int_text
from ticketlens.functions.times import hours_between, parse_day_first

__all__ = [
    "change_failed_broad",
    "change_failed_strict",
    "hash_fraction",
    "high_priority",
    "hours_between",
    "normalize_urgency",
    "null_tokens_to_null",
    "parse_day_first",
    "parse_int_text",
    "rfc_generated",
    "routing_class",
    "seeded_hash",
]
