"""Structured Streaming jobs: the two live detectors, the live blocklist and
the landing-folder publisher, with triggers and checkpointed recovery."""
