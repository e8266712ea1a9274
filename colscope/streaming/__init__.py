"""Incrementally updated streaming profiles. Results do not depend on arrival order, batch sizes or restarts."""
