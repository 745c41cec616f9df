"""Readers for the input tables, raw feed pages and the CRM's field catalog."""
