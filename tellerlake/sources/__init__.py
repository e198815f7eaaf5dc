"""Data sources and sinks: databases, queues, landing directories and warehouse tables."""
