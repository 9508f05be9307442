"""Sources and sinks: landed sheet tables, the layer store, CSV exports and
workbook files."""
