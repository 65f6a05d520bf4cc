"""End-to-end plans: detector replays over history and cross-profile analyses."""
