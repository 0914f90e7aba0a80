"""Jobs that process the log of landed HTTP responses and their payloads."""
