"""Event decoding, validation and stateful per-user profile streams."""
