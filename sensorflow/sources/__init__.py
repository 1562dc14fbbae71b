"""Record sources, consumer positions and sinks."""
