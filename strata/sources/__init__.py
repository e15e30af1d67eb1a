"""Storage: dated raw extracts, bronze landing and registration, history store, replaced tables."""
