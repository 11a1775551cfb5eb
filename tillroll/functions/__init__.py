"""Column expression helpers that take and return Columns and are evaluated entirely in the JVM."""
