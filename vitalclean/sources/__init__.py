"""Sources and sinks: the readings topic, history exports, stores and the console."""
