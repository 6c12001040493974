"""Column expressions shared by every workload (pure Spark built-ins)."""

from ledgerline.functions.numeric import round_half_away, to_cents
from ledgerline.functions.text import clean_text, simple_lower, simple_upper, surrogate_key

__all__ = ["round_half_away", "to_cents", "clean_text", "simple_lower", "simple_upper",
           "surrogate_key"]
