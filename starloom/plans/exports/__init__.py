"""Jobs that consolidate the event log's daily CSV exports and load them into keyed lookup tables."""
