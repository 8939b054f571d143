"""Models fitted on the activity history."""
