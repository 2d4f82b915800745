"""Native column expressions (no UDFs) used by the operators."""
