"""Column-level helpers: calendar arithmetic, exact rounding, text normalisation, positions."""
