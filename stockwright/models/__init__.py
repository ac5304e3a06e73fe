"""Models that are fitted on one DataFrame and then applied to any other."""
