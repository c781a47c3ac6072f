"""DataFrame operators: dictionary tables, message checks and decode, sinks and reports."""
