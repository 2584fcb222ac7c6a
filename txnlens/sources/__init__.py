"""Readers of the transaction tables, the text-feed parser and the keyed result store."""
