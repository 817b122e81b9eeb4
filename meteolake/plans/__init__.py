"""Jobs that store tables: loads, rebuilds, refreshes, exports."""
