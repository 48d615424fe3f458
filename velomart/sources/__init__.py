"""Sources and sinks: raw exports, headerless CSV (plain or one per zip archive), and layer tables."""
