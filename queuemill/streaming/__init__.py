"""Streaming utilities: trigger schedules, batch handlers, batch limits and table-backed state."""
