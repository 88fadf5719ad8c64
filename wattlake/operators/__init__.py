"""DataFrame-to-DataFrame operators: parsing, ordered scans, daily rules, balances."""
