"""Writers for published traces: JSON Lines and CSV, in the published column order and formats."""
