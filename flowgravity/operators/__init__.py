"""DataFrame-to-DataFrame transformations. They read no files and can be chained with ``transform``."""
