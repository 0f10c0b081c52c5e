"""Readers for stored tables, queue batches and stored API payloads."""
