"""DataFrame-to-DataFrame operators: ledger preparation, reports, risk and forecast."""
