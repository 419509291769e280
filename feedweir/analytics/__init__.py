"""Dashboard metrics for the retail and weather feeds."""
