"""DataFrame transformations.

`skew`, `ordered`, `percentiles` and `series` are generic utilities for tables that may have
skewed keys. The other modules contain the business logic. Monetary values use decimal types
throughout. Duplicate rows in a table are exact copies, so `distinct()` over the ID and the
required columns is enough to deduplicate them.
"""
