"""Traffic reports over the typed activity history."""
