"""Column-level building blocks: text matching, bands and labels, exact rounding."""

from staffscope.functions import bands, numbers, text

__all__ = ["bands", "numbers", "text"]
