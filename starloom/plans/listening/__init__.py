"""Event log reports on song popularity, audience and listening sequences."""
