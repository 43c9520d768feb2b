"""Sources and sinks: input tables, Kafka, text files and job output tables."""
