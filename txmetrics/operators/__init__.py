"""DataFrame-to-DataFrame operators: legs, metrics, windows, flags, ledgers."""
