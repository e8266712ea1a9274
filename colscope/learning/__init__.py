"""Statistical models for analyses that go beyond rule-based profiling."""
