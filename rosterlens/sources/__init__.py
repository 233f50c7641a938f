"""Sources and sinks: the main export, CSV roster lines, workbook cells, and table writers."""
