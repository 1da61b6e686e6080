"""Relational building blocks: current versions, as-of rollups, skew-split range joins,
sliced group ranks, pro-rata allocation and XIRR."""
