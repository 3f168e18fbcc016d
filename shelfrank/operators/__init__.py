"""The library's DataFrame-to-DataFrame transformations."""
