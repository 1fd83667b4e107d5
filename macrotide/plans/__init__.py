"""End-to-end jobs: publisher normalisers, sinks and the collection run."""
