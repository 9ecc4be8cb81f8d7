"""Reusable DataFrame building blocks."""

from cartwheel.operators.ranking import bottom_k, top_k, top_k_per_group
from cartwheel.operators.bands import outside_band

__all__ = ["bottom_k", "top_k", "top_k_per_group", "outside_band"]
