"""DataFrame operators over the typed trip table."""
