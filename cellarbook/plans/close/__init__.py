"""The monthly close: run and validate each stage, and write outputs for the snapshots that pass."""
