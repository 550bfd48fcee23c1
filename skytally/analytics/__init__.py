"""Exact analytics on typed flight data, beyond the standard reports.

Unless documented otherwise, duplicate and cancelled rows are included, codes are matched exactly,
null is treated as a distinct value, and a flight is late if it departed or arrived late. Window
functions run over aggregates whose size scales with the date range and route network, not with
the number of flights.
"""
