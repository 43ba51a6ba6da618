"""Jobs that decode raw message bodies into typed rows."""
