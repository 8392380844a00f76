"""Event serialization, streaming aggregations and query management for the live feed."""
