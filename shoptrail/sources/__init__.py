"""Readers and writers for CSV files, the event store, warehouses and persisted job state."""
