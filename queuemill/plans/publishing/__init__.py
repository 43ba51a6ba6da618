"""Jobs that publish messages to queues."""
