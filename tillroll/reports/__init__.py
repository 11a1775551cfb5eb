"""Human-readable reports, rendered as DataFrames of ordered text lines."""
