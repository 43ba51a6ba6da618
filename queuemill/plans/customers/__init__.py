"""Jobs that analyse customer accounts and behaviour."""
