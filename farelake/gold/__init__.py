"""Gold layer: data marts and the star schema, modelled for downstream consumers."""
