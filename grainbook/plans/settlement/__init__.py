"""Member settlements and payment calculations."""
