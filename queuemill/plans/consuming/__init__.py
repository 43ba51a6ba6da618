"""Jobs that consume messages from queues."""
