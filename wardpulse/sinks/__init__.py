"""Writers for readings, tick files, alert logs and reports."""
