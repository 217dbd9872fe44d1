"""Per-stock and market-wide models fitted to the stored prices."""
