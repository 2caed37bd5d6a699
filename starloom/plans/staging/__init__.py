"""Load the landing area into typed staging tables: inventory files, parse them and quarantine malformed records."""
