"""Column expressions used across operators."""

from reelrank.functions import columns

__all__ = ["columns"]
