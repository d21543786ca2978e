"""End-to-end checks and loads built from the operators."""
