"""Readers and decoders for the feeds, the lookup table and the command log."""
