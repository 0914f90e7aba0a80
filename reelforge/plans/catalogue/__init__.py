"""Jobs that load, filter, audit and summarise the five catalogue dumps."""
