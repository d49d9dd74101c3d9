"""Reading corpora and saved stages, and writing text output."""
