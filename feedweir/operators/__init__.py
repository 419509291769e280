"""DataFrame transforms that are independent of sources and sinks."""
