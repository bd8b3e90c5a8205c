"""Inputs and outputs: declared schemas, table readers, report writers."""
