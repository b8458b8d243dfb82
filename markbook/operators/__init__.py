"""DataFrame-to-DataFrame operators: parsing and validation, statistics with
tied holders, grade bands, estimates, audits, report layouts and roll-ups."""
