"""Sources and sinks: dump archives, dump line tables and the build's output tables."""
