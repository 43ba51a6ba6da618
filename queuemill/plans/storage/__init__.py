"""Jobs that archive, export, compact and erase stored data."""
