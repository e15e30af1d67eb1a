"""Generic DataFrame operators: SCD2 runs, version pairs and audits, column checks, global rank."""
