"""Jobs that maintain stored tables: transactions, customer sets, ratio history."""
