"""DataFrame transformations that turn packets into labelled flow features."""
