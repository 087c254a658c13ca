"""DataFrame-to-DataFrame operators, independent of storage locations and specific tables."""
