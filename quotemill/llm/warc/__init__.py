"""Web archive (WARC) support: ``derivatives`` builds metadata and text records; ``archives`` handles I/O."""
