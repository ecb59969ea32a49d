"""Models that are trained on ticks, saved, and reloaded for scoring."""
