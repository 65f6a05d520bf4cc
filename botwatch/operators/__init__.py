"""DataFrame operators of the bot detector: decoding, clocks, statistics,
rules, the blocklist, consumer offsets, topic and file reports, and sinks."""
