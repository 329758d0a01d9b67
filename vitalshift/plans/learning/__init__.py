"""Models trained on the nightly signals, the training load and the subjects' notes."""
