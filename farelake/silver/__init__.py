"""Silver layer: one cleansed, current row per business key."""
