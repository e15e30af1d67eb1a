"""strata: a layered retail warehouse (bronze, type 2 history, gold marts, checks) on Apache Spark."""
