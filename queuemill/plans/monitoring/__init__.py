"""Jobs that monitor queues and producers."""
