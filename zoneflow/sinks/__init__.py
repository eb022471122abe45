"""Sinks: zone folders, versioned and batch-sliced tables, topics."""
