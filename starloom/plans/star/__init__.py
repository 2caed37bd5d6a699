"""Music star schema: a songplays fact table with user, song, artist and time dimensions, and four load strategies."""
