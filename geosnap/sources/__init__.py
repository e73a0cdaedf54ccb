"""Fixed-schema table readers (batch and streaming) and the sinks jobs write to."""
