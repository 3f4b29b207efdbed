"""Record layouts, readers, parsers and result stores."""
