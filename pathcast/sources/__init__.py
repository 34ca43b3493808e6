"""Data sources and sinks: table definitions, the warehouse and the drop folder."""
