"""Reusable DataFrame operators: keyed first/last, as-of join, segmented history scans, event refinement,
rank dictionaries, flavor lookup and keyed-state merges."""
