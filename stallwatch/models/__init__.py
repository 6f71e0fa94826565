"""Models trained on historical requests and timeouts."""
