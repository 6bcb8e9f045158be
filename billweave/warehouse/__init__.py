"""Production warehouse pipeline: sync, build, validate, publish and refresh."""
