"""Batch jobs that connect operators to sources and sinks, with steps ordered so that reruns are safe."""
