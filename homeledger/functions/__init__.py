"""Row-level transformations: column expressions and the HTML page parser."""
