"""Reading inputs, storing derived tables, CSV in and out, delivered feeds."""
