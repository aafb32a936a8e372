"""DataFrame -> DataFrame operators over the message tables."""
