"""Relational building blocks used by the analyses."""

from marquee.operators.ranking import top_k_per_group, top_n

__all__ = ["top_k_per_group", "top_n"]
