"""Read-only reports on the campus tables, implemented as DataFrame transformations."""
