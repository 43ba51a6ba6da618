"""Sources and sinks: input tables, queues, output tables and their folders."""
