"""Approximate queries with documented error bounds, based on sketches and sampling."""
