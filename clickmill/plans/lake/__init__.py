"""Loading, reading and compacting the activity lake."""
