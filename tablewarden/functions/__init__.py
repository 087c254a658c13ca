"""Column expressions. Nothing in this package reads, writes or shuffles."""
