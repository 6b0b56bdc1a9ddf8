"""Quick estimates from sketches and samples."""
