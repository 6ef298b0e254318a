"""Helpers shared by the forecasters."""

from ticketlens.operators.keys import SERIES_KEY, drop_series_key, key_schema, with_series_key

__all__ = ["SERIES_KEY", "drop_series_key", "key_schema", "with_series_key"]
