"""Generic DataFrame operators: ranking, top-k, sequences, baskets and graphs."""
