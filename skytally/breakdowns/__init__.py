"""Standard report measures, grouped by other dimensions."""
