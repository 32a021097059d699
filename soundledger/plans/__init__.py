"""Reports over the store: each binds the generic operators to the store's
tables and returns a lazy DataFrame with the report's columns."""
