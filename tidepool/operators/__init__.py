"""DataFrame-to-DataFrame operators: cleaning, spatial joins, statistics,
windows, catalog maintenance, validation and incremental bookkeeping."""
