"""DataFrame-to-DataFrame operators of the supervision pipeline."""
