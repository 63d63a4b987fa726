"""Readers of the stored tables and raw deliveries, and the text sinks."""
