"""Readers of the landed export tables, layer writers and the external-table sink."""
