"""Sources and sinks: envelope tables, file streams, Kafka adapters and record writers."""
