"""Writers for catalog tables, bucketed tables and target databases."""
